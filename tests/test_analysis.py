"""Analyses of sales and sources against written-out rows and plain Python."""

import datetime
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tributary import jobs
from tributary.operators.ranking import rows_below
from tributary.plans import audits, forecast, reports
from tributary.sources.raw import read_table

DAY = datetime.date


def test_rows_below_counts_ties_and_nulls(spark):
    values = [None, None, 3, 3, 3, 1, 7]
    rows = rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect()
    assert {r.v: r.below for r in rows} == {None: 0, 1: 2, 3: 3, 7: 6}


def test_segments_score_by_the_share_of_lower_values(spark, odd):
    rows = reports.customer_segments(jobs.customer_behavior(spark, odd)).collect()
    assert rows
    for score, value in reports.SEGMENT_SCORES.items():
        number = lambda r: (r[value] is not None, r[value] or 0) if value != "last_order" else r[value].toordinal()
        ordered = sorted(map(number, rows))
        for r in rows:
            assert r[score] == 1 + 5 * ordered.index(number(r)) // len(rows)


def test_revenue_bridge_adds_up(spark, odd):
    rows = jobs.revenue_bridge(spark, odd).collect()
    assert all(r.raw_sales + r.dropped + r.repaired + r.fan_out == r.fact_total for r in rows)
    years = Counter(r[0] for r in read_table(spark, odd, "crm_sales_details").select(F.year("sls_order_dt")).collect())
    assert {r.order_year for r in rows} == set(years) and len(rows) == len(years)
    total = jobs.fact_sales(spark, odd).agg(F.sum("sales")).first()[0]
    assert sum(r.fact_total for r in rows) == total


def test_margin_leaves_out_lines_without_cost_or_measures(spark):
    lines = [(DAY(2024, 5, 3), "A_B", 1, 100, 2, 30), (DAY(2024, 5, 9), "A_B", 1, None, 2, 30),
             (DAY(2024, 5, 9), "A_B", 1, 50, None, 30), (DAY(2024, 5, 9), None, None, 70, 1, None)]
    rows = reports.gross_margin_by_month(spark.createDataFrame(
        lines, "order_date date, category_id string, product_id bigint, sales bigint, "
               "sls_quantity bigint, prd_cost bigint")).collect()
    assert {tuple(map(str, r)) for r in rows} == {("2024-05-01", "A_B", "3", "2", "100", "60", "40"),
                                                  ("2024-05-01", "None", "1", "1", "0", "0", "0")}


def test_products_of_one_order_are_paired_once(spark):
    lines = [("1", "b"), ("1", "A "), ("1", "a"), ("2", "A"), ("2", "B"), ("3", "C"), ("3", None), ("4", "A")]
    rows = reports.products_bought_together(spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string"))
    assert [tuple(r) for r in rows.collect()] == [("A", "B", 2, 3, 2, 2 * 4 / (3 * 2))]


def test_forecast_reads_only_earlier_months(spark):
    months = [DAY(y, m, 1) for y in (2022, 2023, 2024) for m in range(1, 13)]
    rows = [("A", m, float(10 * m.month)) for m in months] + [("B", DAY(2023, 11, 1), 6.0), ("C", DAY(2024, 12, 1), 9.0)]
    table = spark.createDataFrame(rows, "category_id string, month date, units double")
    found = {(r[0], r[1].month): r[2] for r in forecast.forecast_demand(table).collect()}
    assert set(found) == {(c, m) for c in "AB" for m in (10, 11, 12)}
    assert abs(found["A", 12] - 120) < 2 and found["B", 10] == 0 and found["B", 11] > 0
    changed = table.withColumn("units", F.when(F.col("month") >= "2024-10-01", 1000.0).otherwise(F.col("units")))
    assert {(r[0], r[1].month): r[2] for r in forecast.forecast_demand(changed).collect()} == found
    assert forecast.forecast_demand(table.limit(0)).collect() == []


def test_unmapped_values_are_counted_as_the_rules_see_them(spark, sf0001):
    raw = {t: read_table(spark, sf0001, t).limit(0) for t in ("crm_cust_info", "crm_prd_info", "erp_cust_az12")}
    raw["erp_loc_a101"] = spark.createDataFrame([(" Spain",), ("SPAIN",), ("usa",), (" ",), (None,)], "CNTRY string")
    assert [tuple(r) for r in audits.unmapped_source_values(raw).collect()] == [("erp_loc_a101", "CNTRY", "SPAIN", 2)]


def test_return_probability_beats_the_average(spark, sf0001, sf001, odd):
    for folder in (sf0001, sf001, odd):
        sales = jobs.silver_sales(spark, folder).checkpoint()
        last = sales.agg(F.max("sls_order_dt")).first()[0]
        first = F.trunc(F.add_months(F.lit(last), -2), "month")
        back = {r[0] for r in sales.where(F.col("sls_order_dt") >= first).select("sls_cust_id").distinct().collect()}
        rows = [(r.probability, r.customer_id in back) for r in jobs.customer_return_probability(spark, folder).collect()]
        mean = sum(y for _, y in rows) / len(rows)
        assert all(0 <= p <= 1 for p, _ in rows)
        assert sum((p - y) ** 2 for p, y in rows) < sum((mean - y) ** 2 for _, y in rows)
