"""Audits against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from rosterlab.operators import audit
from rosterlab.plans import jobs as J
from rosterlab.plans import queries as Q
from tests.conftest import assert_same, data_dir, duck_for

CASES = [
    (J.workforce_audit, audit.WORKFORCE_AUDIT_SQL),
    (Q.audit_primary_keys, audit.AUDIT_PRIMARY_KEYS_SQL),
    (Q.audit_foreign_keys, audit.AUDIT_FOREIGN_KEYS_SQL),
    (Q.audit_not_null, audit.AUDIT_NOT_NULL_SQL),
    (Q.audit_checks, audit.AUDIT_CHECKS_SQL),
    (Q.audit_lengths, audit.AUDIT_LENGTHS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck_for(base), sql)
