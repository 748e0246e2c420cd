"""Column searches, snapshot changes and revenue drivers against plain Python."""

import itertools

import pytest

from tributary import jobs
from tributary.plans import drivers, snapshots
from tributary.plans.silver import silver_locations


def test_snapshots_of_locations(spark):
    """Ids and countries made up for the test."""
    made = lambda rows: spark.createDataFrame(rows, "CID string, CNTRY string")
    before = made([("C-1", "US"), ("C-2", "US"), ("C3", "DE"), ("C-4", None), ("C-5", "US"), ("C-5", "DE"), ("C-6", "US")])
    after = made([("C1 ", "usa"), ("C-2", "France"), ("c-4", ""), ("C-5", "DE"), ("C-5", "US"), ("C-6", "US"), ("C-6", "US"), ("C-7", "US")])
    got = {tuple(r) for r in snapshots.snapshot_changes(before, after, silver_locations).collect()}
    assert got == {("C1", "respelled", 1, 1), ("C2", "changed", 1, 1), ("C3", "removed", 1, 0), ("C4", "respelled", 1, 1),
                   ("C6", "changed", 1, 2), ("C7", "added", 0, 1)}


@pytest.fixture()
def flat(spark, odd):
    return jobs.Warehouse(spark, odd).sales_attributes


def test_drivers_equal_plain_python(spark, flat):
    names = drivers.ATTRIBUTES
    totals = {}
    for r in flat.where("year(order_date) IN (2024, 2025)").collect():
        for size in range(6):
            for fixed in itertools.combinations(names, size):
                sums = totals.setdefault((fixed, tuple(r[n] for n in fixed)), [0, 0])
                sums[r.order_date.year - 2024] += int(r.sales or 0)
    change = {k: b - a for k, (a, b) in totals.items()}
    whole = change[(), ()]
    narrower = {}
    for (fixed, values), moved in change.items():
        for n in range(len(fixed)):
            narrower.setdefault((fixed[:n] + fixed[n + 1:], values[:n] + values[n + 1:]), []).append(moved)
    expected = set()
    for (fixed, values), moved in change.items():
        sign = 1 if moved > 0 else -1
        if fixed and moved and 20 * abs(moved) >= abs(whole) and not any(
                10 * m * sign >= 8 * abs(moved) for m in narrower.get((fixed, values), [])):
            at = dict(zip(fixed, values))
            expected.add((",".join(fixed), *[at.get(n) for n in names], *totals[fixed, values], moved))
    got = drivers.revenue_change_drivers(flat, 2024, 2025).collect()
    assert {(*r[:6], *map(int, r[6:9])) for r in got} == expected and expected
    assert all(abs(r.share - int(r.change) / whole) < 1e-9 for r in got)


def test_all_tables_are_searched(spark, sf0001):
    found = {r.table_name for r in jobs.column_dependencies(spark, sf0001).collect()}
    assert len(found) == 6 and jobs.column_inclusions(spark, sf0001).count() and jobs.erp_snapshot_changes(spark, sf0001).count()
