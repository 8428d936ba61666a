"""Audits and listings on small tables whose faults were put in by hand.

All rows here are made up for the test; each fault has its expected row below.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from rosterlab.operators import audit, reports
from rosterlab.sources.schemas import SCHEMAS

AS_OF = date(2026, 12, 15)
LONG_NAME = "N" * 41

KEYS = {("employees", "2", 2), ("vacancies", "1|1", 2)}
REFERENCES = {
    ("employees", "employees.chief_id", "2", "7"),
    ("departments", "departments.chief_id", "2", "99"),
    ("paychecks", "paychecks.eid", "5|2026-01-02", "5"),
    ("vacancies", "vacancies.position_id", "2|3", "3"),
    ("positions", "positions.cat_name", "2", "Nowhere"),
}
MISSING = {("employees", "last_name", "2"), ("departments", "city", "2"), ("paychecks", "pay_check_day", "1|")}
CHECKS = {
    ("employees", "hired_by_as_of", "2"),
    ("pay_categories", "band_order", "Odd"),
    ("vacancies", "quota_non_negative", "2|3"),
    ("paychecks", "pay_day_first", "5|2026-01-02"),
}
LENGTHS = {("employees", "house", "2", 11), ("departments", "dep_name", "2", 41)}


@pytest.fixture(scope="module")
def t(spark):
    def person(eid, last, chief, dep, position, hired, house="1"):
        return (eid, "A", last, chief, dep, position, None, None, None, hired, "C", None, "S", house, None)

    rows = {
        "pay_categories": [("Top   ", Decimal(10), Decimal(20)), ("Odd", Decimal(30), Decimal(20))],
        "positions": [(1, "Head  ", None, "Top"), (2, "Clerk", "d ", "Nowhere")],
        "departments": [
            (1, "Main ", 1, "C", None, "S", "1", None),
            (2, LONG_NAME + "  ", 99, None, None, "S", "1", None),
        ],
        "vacancies": [(1, 1, 1), (1, 1, 2), (3, 2, -1)],
        "employees": [
            person(1, "B", None, 1, 1, date(2020, 1, 1)),
            # Hired a day late, with a missing name, an unknown chief and a house number of 11 characters.
            person(2, None, 7, None, 2, date(2026, 12, 16), "1" * 11 + "  "),
            # The bounds themselves are allowed.
            person(2, "B" * 40, 1, 1, 1, AS_OF, "1" * 10 + "  "),
        ],
        "paychecks": [(1, date(2026, 1, 1), None, None), (5, date(2026, 1, 2), None, None), (1, None, None, None)],
    }
    return {name: spark.createDataFrame(found, SCHEMAS[name]) for name, found in rows.items()}


def _rows(df, *columns):
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_listings(t):
    assert _rows(reports.list_positions(t["positions"]), "position_id", "pos_name", "pos_descript") == {
        (1, "Head", None),
        (2, "Clerk", "d"),
    }
    assert _rows(reports.list_departments(t["departments"]), "dep_id", "dep_name") == {(1, "Main"), (2, LONG_NAME)}


def test_each_audit_finds_its_faults(t):
    assert _rows(audit.audit_primary_keys(t), "table_name", "row_key", "n_rows") == KEYS
    assert _rows(audit.audit_foreign_keys(t), "table_name", "rule", "row_key", "bad_value") == REFERENCES
    assert _rows(audit.audit_not_null(t), "table_name", "column_name", "row_key") == MISSING
    assert _rows(audit.audit_checks(t, AS_OF), "table_name", "rule", "row_key") == CHECKS
    assert _rows(audit.audit_lengths(t), "table_name", "column_name", "row_key", "length") == LENGTHS


def test_whole_audit_is_the_union(t):
    want = {("primary_key", table, "primary_key", key) for table, key, _ in KEYS}
    want |= {("foreign_key", table, rule, key) for table, rule, key, _ in REFERENCES}
    want |= {("not_null", *row) for row in MISSING} | {("check", *row) for row in CHECKS}
    want |= {("length", table, column, key) for table, column, key, _ in LENGTHS}
    assert _rows(audit.workforce_audit(t, AS_OF), "audit", "table_name", "rule", "row_key") == want
