"""Versions on two time axes and the restated revenue report against plain Python, on rows made up for the tests."""

import datetime as dt
import itertools
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tributary import jobs
from tributary.plans import gold, history, silver
from tributary.schemas import DELIVERED_SCHEMAS, RAW_SCHEMAS
from tributary.sources.raw import RawLayer


def _customer_rows(seed):
    rng = random.Random(seed)
    days = [None, *[dt.date(2020, 1, 1) + dt.timedelta(9 * n) for n in range(5)]]
    row = lambda i: (i, rng.choice(["CU1", "CU2 "]), rng.choice(["Ann", " Ann", "Bea", None]), "Ash",
                     rng.choice(["S", "M", None]), "F", rng.choice(days))
    first = [row(rng.choice([None, *range(30)])) for _ in range(60)]
    later = [(*row(rng.randrange(40)), dt.datetime(2025, 12, rng.randrange(2, 8), 3)) for _ in range(70)]
    return first, later + later[:5]


def _known(versions, moment):
    """Validity and cleaned values of one customer's versions, as known at a moment."""
    starts = {}
    for row, arrived in versions:
        if arrived <= moment:
            starts.setdefault(row[6], []).append((-arrived.timestamp(), *[(v is None, v or "") for v in row[1:6]]))
    ordered = sorted(starts, key=lambda d: d or dt.date.min)
    ends = [d - dt.timedelta(1) for d in ordered[1:]] + [None]
    label = {"S": "Single", "M": "Married"}
    found = {}
    for start, end in zip(ordered, ends):
        key, name, last, status, _ = [None if missing else v for missing, v in min(starts[start])[1:]]
        found[start, end] = (key, name and name.strip(), last, label.get(status, "N/A"), "Female")
    return found


def test_customer_history_equals_plain_python(spark):
    first, later = _customer_rows(1)
    begin = dt.datetime(1900, 1, 1)
    by_id = {}
    for row in first:
        by_id.setdefault(row[0], []).append((row, begin))
    for row in later:
        by_id.setdefault(row[0], []).append((row[:7], row[7]))
    expected = []
    for i, versions in by_id.items():
        if i is None:
            continue
        moments = sorted({arrived for _, arrived in versions})
        states = [_known(versions, m) for m in moments]
        for n, state in enumerate(states):
            for validity, values in state.items():
                if n and states[n - 1].get(validity) == values:
                    continue
                end = next((k for k in range(n, len(states)) if states[k].get(validity) != values), None)
                expected.append((i, *validity, None if moments[n] == begin else moments[n], moments[end] if end else None, *values))
    got = history.customer_history(spark.createDataFrame(first, RAW_SCHEMAS["crm_cust_info"]),
                                   spark.createDataFrame(later, DELIVERED_SCHEMAS["crm_cust_info_changes"]))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_every_customer_has_one_open_row(spark, odd):
    rows = jobs.customer_history(spark, odd)
    current = rows.where("valid_to IS NULL AND known_to IS NULL").groupBy("customer_id").count()
    assert current.where("count <> 1").count() == 0
    assert current.count() == rows.select("customer_id").distinct().count()


def test_sales_as_known_ignore_what_arrives_later(spark, odd):
    day = dt.datetime(2025, 12, 16)
    raw = RawLayer(spark, odd)
    changes = {t: raw[t].where(F.col("arrived_at") <= F.lit(day)) for t in ("crm_cust_info_changes", "crm_prd_info_changes")}
    got = Counter(map(tuple, jobs.sales_as_known(spark, odd, str(day)).collect()))
    people = {}
    for r in history.customer_history(raw.customers, changes["crm_cust_info_changes"]).where("known_to IS NULL").collect():
        people.setdefault(r.customer_id, []).append(r)
    versions = silver.silver_products(history.products_known_at(raw.products, changes["crm_prd_info_changes"], F.lit(day)))
    lines = gold.sales_with_valid_version(jobs.silver_sales(spark, odd), versions, ["prd_cost"])
    expected = Counter()
    for r in lines.collect():
        known = sorted(people.get(r.sls_cust_id, []), key=lambda p: p.valid_from or dt.date.min)
        valid = [p for p in known if (p.valid_from or dt.date.min) <= r.order_date <= (p.valid_to or dt.date.max)] or known[:1]
        who = (valid[0].customer_number, valid[0].marital_status, valid[0].gender) if valid else (None,) * 3
        expected[(r.order_number, r.order_date, r.sls_prd_key, r.sls_cust_id, r.sales, r.product_id, r.category_id, r.prd_cost, *who)] += 1
    assert got == expected


def _report(sales, versions):
    """The report computed anew from all rows."""
    rows = gold.sales_with_valid_version(sales, versions).groupBy(
        F.trunc("order_date", "month").alias("m"), "category_id").agg(F.count(F.lit(1)), F.coalesce(F.sum("sales"), F.lit(0)))
    return {(r[0], r[1]): (r[2], int(r[3])) for r in rows.collect()}


def test_logged_changes_add_up(spark, sf001):
    rows = sorted(map(tuple, jobs.revenue_restatements(spark, sf001).collect()), key=str)
    assert rows and len({r[:3] for r in rows}) == len(rows)
    for _, figure in itertools.groupby(sorted(rows, key=lambda r: (str(r[1:3]), r[0])), key=lambda r: str(r[1:3])):
        figure = list(figure)
        assert all(b[4] - a[4] == b[5] for a, b in zip(figure, figure[1:]))
        assert all((a[3], a[4]) != (b[3], b[4]) for a, b in zip(figure, figure[1:]))
