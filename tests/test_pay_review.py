"""Pay reviews, the quarterly bonus and staff transfers against DuckDB and small hand-made cases."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from rosterlab.operators import bonus, pay_review, rebalance
from rosterlab.plans import jobs as J
from rosterlab.plans import queries as Q
from rosterlab.sources.tables import current_snapshot, load_table, read_snapshot
from tests.conftest import assert_same, data_dir, duck_for, rows_of

CASES = [
    (Q.back_pay_due, pay_review.BACK_PAY_DUE_SQL),
    (Q.payroll_reconciliation, pay_review.PAYROLL_RECONCILIATION_SQL),
    (J.monthly_pay_run, pay_review.MONTHLY_PAY_RUN_SQL),
    (J.post_quarterly_bonus, bonus.POST_QUARTERLY_BONUS_SQL),
]
PAY = "eid bigint, pay_check_day date, salary decimal(19,4), bonus decimal(19,4)"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck_for(base), sql)


def test_minimum_counts_from_the_next_month_start(spark):
    cols = "change_id bigint, cat_name string, new_min_salary decimal(19,4), new_max_salary decimal(19,4), changed_at timestamp"
    changes = spark.createDataFrame(
        [
            (1, "A  ", D(200), None, datetime(2026, 2, 1)),
            (2, "A", D(300), None, datetime(2026, 2, 1, 0, 0, 1)),
            (3, "A", D(250), None, datetime(2026, 2, 20)),
        ],
        cols,
    )
    bands = spark.createDataFrame([(1, "A", D(100)), (2, "B", D(150))], "position_id bigint, cat_name string, min_salary decimal(19,4)")
    employees = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (2, 2), (3, 9)], "eid bigint, position_id bigint")
    pay = [(e, date(2026, m, 3), D(120), None) for e in (1, 2, 3, 4) for m in (1, 2, 3)]
    got = rows_of(pay_review.back_pay_due(spark.createDataFrame(pay, PAY), employees, bands, changes).select("eid", "month", "min_salary"))
    assert [(int(e), m.month, int(low)) for e, m, low in got] == [(1, 2, 200), (1, 3, 250), (2, 2, 150), (2, 3, 150)]


def test_reconciliation_of_a_small_staff(spark):
    staff = spark.createDataFrame([(1, date(2026, 1, 31)), (1, date(2026, 3, 1)), (2, date(2026, 12, 1))], "eid bigint, hiring_date date")
    pay = [(1, date(2026, 1, 1), D(5), D(1)), (1, date(2026, 1, 1), D(5), D(1)), (1, date(2026, 2, 9), None, None), (7, date(2026, 2, 1), D(3), None)]
    got = pay_review.payroll_reconciliation(spark.createDataFrame(pay, PAY), staff, date(2026, 4, 15))
    assert {(r.eid, r.month.month, r.issue, int(r.paid)) for r in got.collect()} == {
        (1, 1, "TOO_EARLY", 6), (7, 2, "NOT_EMPLOYED", 3), (1, 3, "UNPAID", 0), (1, 4, "UNPAID", 0)
    }
    empty = spark.createDataFrame([], PAY)
    assert pay_review.payroll_reconciliation(empty, staff, date(2026, 4, 15)).count() == 0


def test_quarterly_bonus_changes_only_its_rows(spark, tmp_path):
    base = data_dir("odd")
    changed = J.post_quarterly_bonus(spark, base, out=str(tmp_path))
    new = read_snapshot(spark, current_snapshot(spark, f"{tmp_path}/post_quarterly_bonus"), "paychecks")
    old = load_table(spark, base, "paychecks")
    assert new.count() == old.count()
    before, after = (Counter(map(tuple, t.select("eid", "pay_check_day", "bonus").collect())) for t in (old, new))
    expected = before.copy()
    for r in changed.collect():
        expected[(r.eid, r.pay_check_day, r.old_bonus)] -= 1
        expected[(r.eid, r.pay_check_day, r.bonus)] += 1
    assert +expected == after


def _check_transfers(vacancies, employees, departments, transfers):
    """Every rule, and the largest possible number of transfers for each position."""
    quota, places, staff = {}, {}, {}
    for dep, pos, n in vacancies:
        quota[dep, pos] = max(quota.get((dep, pos), 0), n)
    for eid, dep, pos in employees:
        places.setdefault(eid, set()).add((dep, pos))
        staff.setdefault((dep, pos), set()).add(eid)
    fixed = {e for e, p in places.items() if len(p) > 1} | set(departments)
    over = {s: len(staff.get(s, ())) - q for s, q in quota.items()}
    leaving = Counter((f, p) for _, p, f, _ in transfers)
    coming = Counter((t, p) for _, p, _, t in transfers)
    assert len({t[0] for t in transfers}) == len(transfers)
    assert all(places[e] == {(f, p)} and e not in fixed for e, p, f, _ in transfers)
    assert all(n <= over[s] for s, n in leaving.items()) and all(n <= -over[s] for s, n in coming.items())
    can_leave, can_come = Counter(), Counter()
    for s, n in over.items():
        can_leave[s[1]] += min(max(n, 0), len(staff.get(s, set()) - fixed))
        can_come[s[1]] += max(-n, 0)
    assert Counter(p for _, p, _, _ in transfers) == +Counter({p: min(n, can_come[p]) for p, n in can_leave.items()})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transfers_fill_as_many_seats_as_possible(spark, folder):
    base = data_dir(folder)
    con = duck_for(base)
    got = [tuple(r) for r in Q.rebalance_staff(spark, base).collect()]
    _check_transfers(
        con.execute("SELECT dep_id, position_id, quantity FROM vacancies").fetchall(),
        con.execute("SELECT eid, dep_id, position_id FROM employees").fetchall(),
        [r[0] for r in con.execute("SELECT chief_id FROM departments").fetchall()],
        got,
    )
    assert got


def test_transfers_with_a_chief_and_a_doubled_quota(spark):
    vacancies = [(1, 1, 1), (1, 1, 0), (2, 1, 9), (3, 1, -1), (4, 2, 5)]
    employees = [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 3, 1), (4, None, 1), (5, 3, 1), (5, 3, 1), (6, 3, 2)]
    departments = [1, None, 2]
    frames = (
        spark.createDataFrame(vacancies, "dep_id bigint, position_id bigint, quantity int"),
        spark.createDataFrame(employees, "eid bigint, dep_id bigint, position_id bigint"),
        spark.createDataFrame([(c,) for c in departments], "chief_id bigint"),
    )
    got = [tuple(r) for r in rebalance.rebalance_staff(*frames).collect()]
    _check_transfers(vacancies, employees, departments, got)
    assert sorted(got) == [(3, 1, 1, 2), (5, 1, 3, 2)]


def test_pay_run_settles_each_month_once(spark, tmp_path):
    base = data_dir("odd")
    first = J.monthly_pay_run(spark, base, out=str(tmp_path))
    folder = current_snapshot(spark, f"{tmp_path}/monthly_pay_run")
    new, old = read_snapshot(spark, folder, "paychecks"), load_table(spark, base, "paychecks")
    assert new.count() == old.count() + first.count()
    settled = read_snapshot(spark, folder, "pay_settlements")
    extra = first.filter("salary is not null").selectExpr("sum(pay_due - salary)").first()[0]
    assert extra > 0 and settled.selectExpr("sum(amount)").first()[0] == extra

    assert J.monthly_pay_run(spark, base, earlier=folder, out=str(tmp_path)).count() == 0
    later = J.monthly_pay_run(spark, base, month=date(2027, 2, 1), as_of=date(2027, 1, 15), earlier=folder, out=str(tmp_path))
    assert later.filter("salary is not null and unpaid_months > 0").count() == 0
    assert later.count() >= first.count()
