"""Properties: batch admission equals one-at-a-time admission, the band fold equals a
plain loop, results do not depend on partitioning, and plans stay shuffle-friendly."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rosterlab.operators import cascade, requests
from rosterlab.plans import queries as Q
from rosterlab.sources.schemas import SCHEMAS
from rosterlab.sources.tables import load_table
from tests.conftest import data_dir, rows_of

T0 = datetime(2026, 1, 1)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    quotas=st.lists(st.integers(-1, 3), min_size=1, max_size=3),
    heads=st.lists(st.integers(0, 4), min_size=3, max_size=3),
    asks=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=12),
)
def test_batch_admission_equals_one_at_a_time(spark, quotas, heads, asks):
    # Invented slots (department d, position 1), staff and hire requests.
    vac = [(1, d, q) for d, q in enumerate(quotas)]
    emp = [(1000 * d + i, d, 1) for d in range(3) for i in range(heads[d])]
    req = [(k, T0 + timedelta(minutes=m), "HIRE", d, 1) for k, (d, m) in enumerate(asks)]
    vacancies = spark.createDataFrame(vac, "position_id bigint, dep_id bigint, quantity int")
    employees = spark.createDataFrame(emp, "eid bigint, dep_id bigint, position_id bigint")
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["staff_requests"].fields)
    full = [(k, t, kind, None, None, None, p, d, None, None, None) for k, t, kind, d, p in req]
    hires = spark.createDataFrame(full, cols)
    got = {r.req_id: r.status for r in requests.admit_by_quota(hires, vacancies, employees).collect()}
    staff = {d: heads[d] for d in range(3)}
    quota = {d: q for d, q in enumerate(quotas)}
    want = {}
    for k, t, _, d, _ in sorted(req, key=lambda r: (r[1], r[0])):
        if d not in quota:
            want[k] = "NO_SUCH_SLOT"
        elif staff.get(d, 0) + 1 <= max(quota[d], 1):
            want[k] = "ACCEPTED"
            staff[d] = staff.get(d, 0) + 1
        else:
            want[k] = "NO_VACANCY"
    assert got == want


def _loop_rescale(salary, steps):
    for lo, hi, new_min in steps:
        if salary is not None and lo != 0 and lo <= salary <= hi:
            q = (salary / lo).quantize(Decimal("0.0001"), rounding=ROUND_DOWN)
            salary = (q * new_min).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return salary


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_floor_fold_equals_loop(spark, folder):
    base = data_dir(folder)
    cats = sorted(load_table(spark, base, "pay_categories").collect(), key=lambda r: r.cat_name.encode())
    floor = Decimal("10000")
    steps = [(r.min_salary, r.max_salary, floor) for r in cats if r.min_salary < floor]
    result = cascade.raise_salary_floor(load_table(spark, base, "employees"), load_table(spark, base, "pay_categories"), floor)
    for r in result.rows.select("salary_before", "salary_rescaled").collect():
        assert r.salary_rescaled == _loop_rescale(r.salary_before, steps)


@pytest.mark.parametrize("query", [Q.vacancy_count, Q.payroll_by_month, Q.piece_activity, Q.reporting_chain])
def test_results_do_not_depend_on_partitioning(spark, query):
    base = data_dir("sf0.001")
    first = rows_of(query(spark, base))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        assert rows_of(query(spark, base)) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


READ_ONLY = [
    name for name in dir(Q)
    if not name.startswith("_") and callable(getattr(Q, name)) and getattr(Q, name).__module__ == Q.__name__
    and name not in ("reporting_chain", "date")
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plans_have_no_cartesian_products_or_row_udfs(spark, name):
    df = getattr(Q, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("\n") if "FileScan parquet" in line]


def test_scans_read_only_needed_columns_and_push_filters(spark):
    from datetime import date

    from rosterlab.operators import bands as B
    from rosterlab.operators import bonus

    base = data_dir("sf0.001")
    employee_scans = [s for s in _scans(Q.vacancy_count(spark, base)) if "employees.parquet" in s]
    assert employee_scans
    for scan in employee_scans:
        schema = scan[scan.index("ReadSchema: struct<") :]
        assert "salary" not in schema and "first_name" not in schema
    bands = B.position_bands(load_table(spark, base, "positions"), load_table(spark, base, "pay_categories"))
    changed, _ = bonus.give_bonus(
        load_table(spark, base, "paychecks"), load_table(spark, base, "employees"), bands,
        Decimal("0.05"), "Specialist", date(2026, 12, 15),
    )
    pay_scans = [s for s in _scans(changed) if "paychecks.parquet" in s]
    assert pay_scans and all("GreaterThanOrEqual(pay_check_day" in s for s in pay_scans)
