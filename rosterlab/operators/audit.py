"""Data-quality audits: the firm's declared keys, references, mandatory columns,
value checks and column widths, each reported as one row per violation.

The audit of references reads each table twice, all others once. Per-column rules of one table are evaluated
in a single scan (an array of rule results, exploded), not one scan per rule.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.keys import row_key
from rosterlab.session import stored
from rosterlab.sources.schemas import PRIMARY_KEYS, SCHEMAS, WORKFORCE_TABLES

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("employees", "chief_id", "employees", "eid"),
    ("departments", "chief_id", "employees", "eid"),
    ("paychecks", "eid", "employees", "eid"),
    ("employees", "dep_id", "departments", "dep_id"),
    ("vacancies", "dep_id", "departments", "dep_id"),
    ("employees", "position_id", "positions", "position_id"),
    ("vacancies", "position_id", "positions", "position_id"),
    ("positions", "cat_name", "pay_categories", "cat_name"),
)

# Columns the firm declares mandatory.
NOT_NULL = {
    "employees": ("eid", "first_name", "last_name", "position_id", "hiring_date", "city", "street", "house"),
    "departments": ("dep_id", "dep_name", "city", "street", "house"),
    "positions": ("position_id", "pos_name", "cat_name"),
    "pay_categories": ("cat_name", "min_salary", "max_salary"),
    "paychecks": ("eid", "pay_check_day"),
    "vacancies": ("position_id", "dep_id", "quantity"),
}

# Declared widths of the text columns, in characters.
WIDTHS = {
    "employees": {
        "first_name": 40, "last_name": 40, "diploma": 80, "city": 40,
        "district": 40, "street": 80, "house": 10, "flat": 10,
    },
    "departments": {"dep_name": 40, "city": 40, "district": 40, "street": 80, "house": 10, "flat": 10},
    "positions": {"pos_name": 80, "pos_descript": 500, "cat_name": 40},
    "pay_categories": {"cat_name": 40},
}


def _key(table: str) -> Column:
    fields = {f.name: f.dataType for f in SCHEMAS[table].fields}
    return row_key([(c, fields[c]) for c in PRIMARY_KEYS[table]], null_as_empty=True)


def value_checks(as_of: date) -> dict[str, tuple[str, Column]]:
    """The value checks: rule name -> (table, predicate); a NULL predicate passes."""
    return {
        "pay_day_first": ("paychecks", F.dayofmonth("pay_check_day") == 1),
        "band_order": ("pay_categories", F.col("min_salary") <= F.col("max_salary")),
        "quota_non_negative": ("vacancies", F.col("quantity") >= 0),
        "hired_by_as_of": ("employees", F.col("hiring_date") <= F.lit(as_of)),
    }


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row; keys with a NULL part are not reported."""
    parts = []
    for name in WORKFORCE_TABLES:
        cols = PRIMARY_KEYS[name]
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        parts.append(
            tables[name]
            .filter(complete)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1)
            .select(F.lit(name).alias("table_name"), _key(name).alias("row_key"), "n_rows")
        )
    return _union(parts)


def _reference(kind: str, col: str, **more: Column) -> Column:
    """A value of ``col`` that names a row of table ``kind``; null if it is NULL."""
    text = col == "cat_name"
    parts = {
        "kind": F.lit(kind),
        "id": F.lit(0).cast("bigint") if text else F.col(col).cast("bigint"),
        "name": F.rtrim(F.col(col)) if text else F.lit(""),
    }
    return F.when(F.col(col).isNotNull(), F.struct(*[c.alias(n) for n, c in {**parts, **more}.items()]))


def _exploded(table: DataFrame, references: list[Column]) -> DataFrame:
    return table.select(F.explode(F.filter(F.array(*references), lambda r: r.isNotNull())).alias("_found")).select("_found.*")


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row.

    One aggregation gathers all references and all parent keys, each table read once, and
    leaves the values that no parent has. These are few, and a second scan finds their rows,
    which stay in place as long as Spark can broadcast the values.
    """
    named, asking = [], []
    for name in WORKFORCE_TABLES:
        refs = [(col, parent) for child, col, parent, _ in FOREIGN_KEYS if child == name]
        keys = sorted({key for _, _, parent, key in FOREIGN_KEYS if parent == name})
        marked = [_reference(parent, col, known=F.lit(False)) for col, parent in refs]
        marked += [_reference(name, key, known=F.lit(True)) for key in keys]
        if marked:
            named.append(_exploded(tables[name], marked))
        if refs:
            row = {"table_name": F.lit(name), "row_key": _key(name)}
            asked = [_reference(p, c, **row, rule=F.lit(f"{name}.{c}"), bad_value=F.col(c).cast("string")) for c, p in refs]
            asking.append(_exploded(tables[name], asked))
    value = ["kind", "id", "name"]
    unknown = stored(_union(named).groupBy(*value).agg(F.max("known").alias("known")).filter("not known").drop("known"))
    return _union(asking).join(unknown, value).select("table_name", "rule", "row_key", "bad_value")


def audit_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per row and mandatory column holding NULL (empty text is not NULL)."""
    parts = []
    for name in WORKFORCE_TABLES:
        flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in NOT_NULL[name]])
        parts.append(
            tables[name]
            .select(_key(name).alias("row_key"), F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("column_name"))
            .select(F.lit(name).alias("table_name"), "column_name", "row_key")
        )
    return _union(parts)


def audit_checks(tables: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """One row per row breaking a value check; repeats each give a row."""
    parts = []
    for rule, (name, predicate) in value_checks(as_of).items():
        parts.append(
            tables[name]
            .filter(~predicate)
            .select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), _key(name).alias("row_key"))
        )
    return _union(parts)


def audit_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text values longer than their declared width, counted in code points after right-trim."""
    parts = []
    for name, widths in WIDTHS.items():
        over = F.array(
            *[
                F.when(F.length(F.rtrim(F.col(c))) > w, F.struct(F.lit(c).alias("c"), F.length(F.rtrim(F.col(c))).alias("n")))
                for c, w in widths.items()
            ]
        )
        parts.append(
            tables[name]
            .select(_key(name).alias("row_key"), F.explode(F.filter(over, lambda x: x.isNotNull())).alias("v"))
            .select(
                F.lit(name).alias("table_name"),
                F.col("v.c").alias("column_name"),
                "row_key",
                F.col("v.n").cast("int").alias("length"),
            )
        )
    return _union(parts)


def _row_rules(name: str, as_of: date) -> list[Column]:
    """Row-level rules of one table as ``struct(audit, rule)`` values, NULL when the row passes."""
    rules = [
        F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("audit"), F.lit(c).alias("rule")))
        for c in NOT_NULL.get(name, ())
    ]
    rules += [
        F.when(~predicate, F.struct(F.lit("check").alias("audit"), F.lit(rule).alias("rule")))
        for rule, (table, predicate) in value_checks(as_of).items()
        if table == name
    ]
    rules += [
        F.when(F.length(F.rtrim(F.col(c))) > w, F.struct(F.lit("length").alias("audit"), F.lit(c).alias("rule")))
        for c, w in WIDTHS.get(name, {}).items()
    ]
    return rules


def workforce_audit(tables: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Every rule of the five audits as one violations table.

    Mandatory columns, value checks and widths are evaluated together in one
    scan per table; keys and references need their own aggregation and joins.
    """
    row_level = []
    for name in WORKFORCE_TABLES:
        found = F.filter(F.array(*_row_rules(name, as_of)), lambda v: v.isNotNull())
        row_level.append(
            tables[name]
            .select(_key(name).alias("row_key"), F.explode(found).alias("v"))
            .select(F.col("v.audit").alias("audit"), F.lit(name).alias("table_name"), F.col("v.rule").alias("rule"), "row_key")
        )
    return _union(
        [
            audit_primary_keys(tables).select(
                F.lit("primary_key").alias("audit"), "table_name", F.lit("primary_key").alias("rule"), "row_key"
            ),
            audit_foreign_keys(tables).select(F.lit("foreign_key").alias("audit"), "table_name", "rule", "row_key"),
            *row_level,
        ]
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of the same rules, used to test the audits.
def _sql_key(table: str) -> str:
    fields = {f.name: f.dataType.typeName() for f in SCHEMAS[table].fields}
    parts = []
    for c in PRIMARY_KEYS[table]:
        text = f"strftime({c}, '%Y-%m-%d')" if fields[c] == "date" else f"CAST({c} AS VARCHAR)"
        parts.append(f"coalesce({text}, '')")
    return " || '|' || ".join(parts)


AUDIT_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_sql_key(t)} AS row_key, count(*) AS n_rows FROM {t} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in PRIMARY_KEYS[t])} "
    f"GROUP BY {', '.join(PRIMARY_KEYS[t])} HAVING count(*) > 1"
    for t in WORKFORCE_TABLES
)


def _fk_sql(child, col, parent, pcol):
    ref = f"rtrim(c.{col})" if col == "cat_name" else f"c.{col}"
    pref = f"rtrim(p.{pcol})" if pcol == "cat_name" else f"p.{pcol}"
    return (
        f"SELECT '{child}' AS table_name, '{child}.{col}' AS rule, {_sql_key(child)} AS row_key, "
        f"CAST(c.{col} AS VARCHAR) AS bad_value FROM {child} c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {pref} = {ref})"
    )


AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(_fk_sql(*fk) for fk in FOREIGN_KEYS)

AUDIT_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_key(t)} AS row_key FROM {t} WHERE {c} IS NULL"
    for t in WORKFORCE_TABLES
    for c in NOT_NULL[t]
)

AUDIT_CHECKS_SQL = " UNION ALL ".join(
    [
        f"SELECT 'paychecks' AS table_name, 'pay_day_first' AS rule, {_sql_key('paychecks')} AS row_key "
        "FROM paychecks WHERE NOT (day(pay_check_day) = 1)",
        f"SELECT 'pay_categories', 'band_order', {_sql_key('pay_categories')} FROM pay_categories "
        "WHERE NOT (min_salary <= max_salary)",
        f"SELECT 'vacancies', 'quota_non_negative', {_sql_key('vacancies')} FROM vacancies WHERE NOT (quantity >= 0)",
        f"SELECT 'employees', 'hired_by_as_of', {_sql_key('employees')} FROM employees "
        "WHERE NOT (hiring_date <= DATE '2026-12-15')",
    ]
)

AUDIT_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_key(t)} AS row_key, "
    f"length(rtrim({c}))::INTEGER AS length FROM {t} WHERE length(rtrim({c})) > {w}"
    for t, widths in WIDTHS.items()
    for c, w in widths.items()
)

WORKFORCE_AUDIT_SQL = f"""
SELECT 'primary_key' AS audit, table_name, 'primary_key' AS rule, row_key FROM ({AUDIT_PRIMARY_KEYS_SQL})
UNION ALL SELECT 'foreign_key', table_name, rule, row_key FROM ({AUDIT_FOREIGN_KEYS_SQL})
UNION ALL SELECT 'not_null', table_name, column_name, row_key FROM ({AUDIT_NOT_NULL_SQL})
UNION ALL SELECT 'check', table_name, rule, row_key FROM ({AUDIT_CHECKS_SQL})
UNION ALL SELECT 'length', table_name, column_name, row_key FROM ({AUDIT_LENGTHS_SQL})
"""
