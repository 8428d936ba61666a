"""Payroll analyses against DuckDB, and approximate statistics against exact ones."""

from __future__ import annotations

import math

import pytest

from rosterlab.operators import payroll
from rosterlab.plans import jobs as J
from rosterlab.plans import queries as Q
from tests.conftest import assert_same, data_dir, duck_for

CASES = [
    (Q.payroll_by_month, payroll.PAYROLL_BY_MONTH_SQL),
    (Q.department_payroll_month, payroll.DEPARTMENT_PAYROLL_MONTH_SQL),
    (Q.category_pay_summary, payroll.CATEGORY_PAY_SUMMARY_SQL),
    (Q.salary_changes, payroll.SALARY_CHANGES_SQL),
    (Q.paycheck_gaps, payroll.PAYCHECK_GAPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck_for(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_paycheck_is_a_row_of_the_latest_day(spark, folder):
    base = data_dir(folder)
    con = duck_for(base)
    got = {r.eid: r for r in Q.last_paycheck(spark, base).collect()}
    latest = dict(con.execute("SELECT eid, max(pay_check_day) FROM paychecks GROUP BY eid").fetchall())
    assert set(got) == set(latest)
    rows = set(con.execute("SELECT eid, pay_check_day, salary, bonus FROM paychecks").fetchall())
    for eid, r in got.items():
        assert r.pay_check_day == latest[eid]
        assert (eid, r.pay_check_day, r.salary, r.bonus) in rows


def _rank_ok(sorted_vals, value, q, tol, at_least=0):
    n = len(sorted_vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(tol * n, at_least)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salary_quantiles_within_rank_error(spark, folder):
    base = data_dir(folder)
    con = duck_for(base)
    sql = """
      WITH pb AS (SELECT p.position_id, rtrim(p.cat_name) AS cat_name FROM positions p
                  JOIN pay_categories c ON rtrim(p.cat_name) = rtrim(c.cat_name)),
           e AS (SELECT DISTINCT * FROM employees)
      SELECT pb.cat_name, list(e.salary ORDER BY e.salary) FROM e JOIN pb USING (position_id)
      WHERE e.salary IS NOT NULL GROUP BY 1"""
    exact = dict(con.execute(sql).fetchall())
    got = Q.approx_salary_quantiles(spark, base).collect()
    assert {r.cat_name for r in got} == set(exact)
    for r in got:
        vals = exact[r.cat_name]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01) and _rank_ok(vals, r.p90, 0.9, 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_department_median_within_rank_error(spark, folder):
    base = data_dir(folder)
    con = duck_for(base)
    sql = """SELECT dep_id, list(salary ORDER BY salary) FROM (SELECT DISTINCT * FROM employees)
             WHERE salary IS NOT NULL GROUP BY 1"""
    exact = dict(con.execute(sql).fetchall())
    got = Q.approx_department_median_salary(spark, base).collect()
    assert {r.dep_id for r in got} == set(exact)
    for r in got:
        vals = exact[r.dep_id]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01, at_least=1)


@pytest.mark.parametrize(
    "query,sql",
    [
        (Q.approx_paid_employees_by_month,
         "SELECT date_trunc('month', pay_check_day)::DATE, count(DISTINCT eid) FROM paychecks GROUP BY 1"),
        (Q.approx_active_boards_by_day,
         "SELECT (moved_at AT TIME ZONE 'UTC')::DATE, count(DISTINCT board_id) FROM moves GROUP BY 1"),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder, query, sql):
    base = data_dir(folder)
    exact = dict(duck_for(base).execute(sql).fetchall())
    got = dict((r[0], r[1]) for r in query(spark, base).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_boards(spark, folder):
    base = data_dir(folder)
    con = duck_for(base)
    counts = dict(con.execute(
        "SELECT board_id, count(DISTINCT move_id) FROM moves GROUP BY 1").fetchall())
    n = con.execute("SELECT count(DISTINCT move_id) FROM moves").fetchone()[0]
    got = {r.board_id: r.n_moves for r in Q.approx_heavy_boards(spark, base).collect()}
    for b, c in counts.items():
        if c >= 0.01 * n:
            assert b in got
        if c < 0.005 * n:
            assert b not in got
    for b, c in got.items():
        assert abs(c - counts[b]) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_paycheck_dedup_counts_rows_and_versions(spark, folder, tmp_path):
    base = data_dir(folder)
    con = duck_for(base)
    exact = {
        (e, d): (n, v)
        for e, d, n, v in con.execute(
            "SELECT eid, pay_check_day, count(*), count(DISTINCT (salary, bonus)) FROM paychecks GROUP BY 1, 2"
        ).fetchall()
    }
    rows = set(con.execute("SELECT eid, pay_check_day, salary, bonus FROM paychecks").fetchall())
    got = J.paycheck_dedup(spark, base, out=str(tmp_path)).collect()
    assert len(got) == len(exact)
    for r in got:
        assert (r.n_rows, r.n_versions) == exact[(r.eid, r.pay_check_day)]
        assert (r.eid, r.pay_check_day, r.salary, r.bonus) in rows
