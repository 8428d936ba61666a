"""Declared schemas of every table the library reads.

Reading with a declared schema (instead of inferring one) keeps the types stable
across files, lets the Parquet reader skip footers' type reconciliation and makes a
mistyped column fail at read time rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
ID = T.LongType()
TEXT = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "pay_categories": _struct(("cat_name", TEXT), ("min_salary", MONEY), ("max_salary", MONEY)),
    "positions": _struct(
        ("position_id", ID), ("pos_name", TEXT), ("pos_descript", TEXT), ("cat_name", TEXT)
    ),
    "band_changes": _struct(
        ("change_id", ID),
        ("cat_name", TEXT),
        ("new_min_salary", MONEY),
        ("new_max_salary", MONEY),
        ("changed_at", T.TimestampType()),
    ),
    "departments": _struct(
        ("dep_id", ID),
        ("dep_name", TEXT),
        ("chief_id", ID),
        ("city", TEXT),
        ("district", TEXT),
        ("street", TEXT),
        ("house", TEXT),
        ("flat", TEXT),
    ),
    "employees": _struct(
        ("eid", ID),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("chief_id", ID),
        ("dep_id", ID),
        ("position_id", ID),
        ("salary", MONEY),
        ("bonus", MONEY),
        ("diploma", TEXT),
        ("hiring_date", T.DateType()),
        ("city", TEXT),
        ("district", TEXT),
        ("street", TEXT),
        ("house", TEXT),
        ("flat", TEXT),
    ),
    "vacancies": _struct(("position_id", ID), ("dep_id", ID), ("quantity", T.IntegerType())),
    "paychecks": _struct(
        ("eid", ID), ("pay_check_day", T.DateType()), ("salary", MONEY), ("bonus", MONEY)
    ),
    "staff_requests": _struct(
        ("req_id", ID),
        ("requested_at", T.TimestampType()),
        ("kind", TEXT),
        ("eid", ID),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("position_id", ID),
        ("dep_id", ID),
        ("offered_salary", MONEY),
        ("pay_year", T.IntegerType()),
        ("new_chief_id", ID),
    ),
    "chessmen": _struct(
        ("board_id", ID), ("cid", T.IntegerType()), ("fcolor", TEXT), ("ftype", TEXT)
    ),
    "placements": _struct(("board_id", ID), ("cid", T.IntegerType()), ("x", TEXT), ("y", TEXT)),
    "moves": _struct(
        ("move_id", ID),
        ("board_id", ID),
        ("cid", T.IntegerType()),
        ("x", TEXT),
        ("y", TEXT),
        ("moved_at", T.TimestampType()),
    ),
}

# The six tables of the firm's workforce schema, in the order audits report them.
WORKFORCE_TABLES = (
    "employees",
    "departments",
    "positions",
    "pay_categories",
    "paychecks",
    "vacancies",
)

# Key columns of the workforce tables; the audits write them joined with '|'.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "employees": ("eid",),
    "departments": ("dep_id",),
    "positions": ("position_id",),
    "pay_categories": ("cat_name",),
    "paychecks": ("eid", "pay_check_day"),
    "vacancies": ("dep_id", "position_id"),
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name``."""
    return SCHEMAS[name]
