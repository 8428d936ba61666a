"""Reports and staffing queries against DuckDB over the same tables."""

from __future__ import annotations

import random

import pytest

from rosterlab.operators import bands, reports, staffing
from rosterlab.plans import queries as Q
from tests.conftest import assert_same, data_dir, duck_for

CASES = [
    (Q.position_bands, bands.POSITION_BANDS_SQL),
    (Q.band_check, bands.BAND_CHECK_SQL),
    (Q.list_positions, reports.LIST_POSITIONS_SQL),
    (Q.list_departments, reports.LIST_DEPARTMENTS_SQL),
    (Q.vacancy_count, staffing.VACANCY_COUNT_SQL),
    (Q.open_positions, staffing.OPEN_POSITIONS_SQL),
    (Q.department_headcount, staffing.DEPARTMENT_HEADCOUNT_SQL),
    (Q.departments_by_staffing, staffing.DEPARTMENTS_BY_STAFFING_SQL),
    (Q.employees_in_category, reports.EMPLOYEES_IN_CATEGORY_SQL),
    (Q.department_roster, reports.DEPARTMENT_ROSTER_SQL),
    (Q.employees_without_bonus, reports.EMPLOYEES_WITHOUT_BONUS_SQL),
    (Q.employees_on_office_street, reports.EMPLOYEES_ON_OFFICE_STREET_SQL),
    (Q.employees_with_diploma, reports.EMPLOYEES_WITH_DIPLOMA_SQL),
    (Q.chief_consistency, reports.CHIEF_CONSISTENCY_SQL),
    (Q.span_of_control, reports.SPAN_OF_CONTROL_SQL),
    (Q.hires_by_month, reports.HIRES_BY_MONTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck_for(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reporting_chain(spark, folder):
    from rosterlab.operators import chain

    base = data_dir(folder)
    assert_same(Q.reporting_chain(spark, base), duck_for(base), chain.REPORTING_CHAIN_SQL)


def test_reporting_chain_cycles_and_dangling(spark):
    from rosterlab.operators import chain

    # Invented rows: a chain to a top, a chief id with no row, a loop with a tail.
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 7), (7, 5), (8, 5), (8, None)]
    df = spark.createDataFrame(rows, "eid bigint, chief_id bigint")
    got = {r.eid: (r.depth, r.top_id, r.chain_end) for r in chain.reporting_chain(df).collect()}
    assert got == {
        1: (0, 1, "TOP"), 2: (1, 1, "TOP"), 3: (2, 1, "TOP"), 4: (0, 4, "DANGLING"),
        5: (2, 7, "CYCLE"), 6: (2, 5, "CYCLE"), 7: (2, 6, "CYCLE"), 8: (3, 7, "CYCLE"),
    }


def test_reporting_chain_equals_walking_up_one_by_one(spark):
    from rosterlab.operators import chain

    # Invented rows: a long line, a long line into a cycle, someone who is their own chief, and random chiefs.
    chosen = random.Random(5)
    chief = {n: n - 1 for n in range(1, 70)} | {n: n + 1 for n in range(100, 140)} | {140: 120, 150: 150}
    chief |= {n: chosen.choice([None, *range(200, 420)]) for n in range(200, 400)}
    expected = {}
    for start in chief:
        path = [start]
        while (up := chief[path[-1]]) in chief and up not in path:
            path.append(up)
        end = "TOP" if up is None else "CYCLE" if up in path else "DANGLING"
        expected[start] = (len(path) - 1, path[-1], end)
    df = spark.createDataFrame(list(chief.items()), "eid bigint, chief_id bigint")
    assert {r.eid: (r.depth, r.top_id, r.chain_end) for r in chain.reporting_chain(df).collect()} == expected
