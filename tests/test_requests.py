"""Personnel-request jobs against DuckDB, and the snapshot rules of each job."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rosterlab.functions.ranking import ranked_in_time_order
from rosterlab.operators import cleaning, requests
from rosterlab.plans import jobs as J
from rosterlab.sources.schemas import SCHEMAS
from rosterlab.sources.tables import current_snapshot, read_snapshot
from tests.conftest import assert_same, data_dir, duck_for

CASES = [
    (J.staff_request_intake, requests.STAFF_REQUEST_INTAKE_SQL),
    (J.admit_by_quota, requests.ADMIT_BY_QUOTA_SQL),
    (J.admit_by_band, requests.ADMIT_BY_BAND_SQL),
    (J.hire_batch, requests.HIRE_BATCH_SQL),
    (J.transfer_batch, requests.TRANSFER_BATCH_SQL),
    (J.dismissal_batch, requests.DISMISSAL_BATCH_SQL),
    (J.chief_succession, requests.CHIEF_SUCCESSION_SQL),
    (J.fill_paychecks, requests.FILL_PAYCHECKS_SQL),
    (J.employee_dedup, cleaning.EMPLOYEE_DEDUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck_for(base), sql)


def test_ranking_equals_row_number(spark):
    t0 = datetime(2026, 1, 1)
    # Invented rows: three groups, one of them much larger, with tied timestamps.
    rows = [(g, t0 + timedelta(seconds=(i * 37) % 5000), i) for g in range(3) for i in range(50 if g else 400)]
    df = spark.createDataFrame(rows, "g int, t timestamp, id int")
    got = ranked_in_time_order(df, ["g"], "t", "id", "r", bucket_seconds=600)
    want = {}
    for g in range(3):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update({(g, r[2]): k + 1 for k, r in enumerate(ordered)})
    assert {(r.g, r.id): r.r for r in got.collect()} == want
    whole = ranked_in_time_order(df, [], "t", "id", "r", bucket_seconds=60)
    ordered = sorted(rows, key=lambda r: (r[1], r[2]))
    assert {(r.g, r.id): r.r for r in whole.collect()} == {(r[0], r[2]): k + 1 for k, r in enumerate(ordered)}


def test_hire_rerun_hires_nobody_twice(spark, tmp_path):
    base = data_dir("sf0.01")
    first = J.hire_batch(spark, base, out=str(tmp_path))
    hired = first.filter(F.col("status") == "ACCEPTED").count()
    assert hired > 0
    folder = current_snapshot(spark, str(tmp_path / "hire_batch"))
    employees = read_snapshot(spark, folder, "employees")
    assert employees.count() == spark.read.parquet(f"{base}/employees.parquet").count() + hired
    again = J.hire_batch(spark, folder, out=str(tmp_path / "again"))
    assert again.join(first.filter("status = 'ACCEPTED'"), "req_id", "left_semi").count() == 0


def test_transfer_to_a_slot_with_quotas_zero_and_minus_one(spark):
    # Made-up rows: one slot is listed with quotas 0 and -1, another with 0 only.
    asked = spark.createDataFrame([(1, 10, 1, 1), (2, 11, 1, 2)], "req_id long, eid long, dep_id long, position_id long")
    staff = spark.createDataFrame([(10,), (11,)], "eid long")
    for f in SCHEMAS["employees"].fields[1:]:
        staff = staff.withColumn(f.name, F.lit(None).cast(f.dataType))
    slots = spark.createDataFrame([(1, 1, 0), (1, 1, -1), (2, 1, 0)], "position_id long, dep_id long, quantity int")
    got = {r.req_id: r.status for r in requests.transfer(asked, staff, slots).outcomes.collect()}
    assert got == {1: "ACCEPTED", 2: "NO_SUCH_SLOT"}


def test_move_batch_window_is_in_utc():
    defaults = J.apply_move_batch.__defaults__
    assert [d.utcoffset() for d in defaults[:2]] == [timedelta(0), timedelta(0)]


def test_fill_paychecks_second_run_adds_nothing(spark, tmp_path):
    base = data_dir("sf0.01")
    added = J.fill_paychecks(spark, base, out=str(tmp_path))
    assert added.count() > 0
    folder = current_snapshot(spark, str(tmp_path / "fill_paychecks"))
    # Lay the new pay table next to the other inputs and run again.
    staged = tmp_path / "staged"
    for t in ("staff_requests", "employees"):
        spark.read.parquet(f"{base}/{t}.parquet").write.parquet(str(staged / f"{t}.parquet"))
    read_snapshot(spark, folder, "paychecks").write.parquet(str(staged / "paychecks.parquet"))
    assert J.fill_paychecks(spark, str(staged), out=str(tmp_path / "second")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_keeps_every_row(spark, folder, tmp_path):
    got = {r.table_name: (r.rows_read, r.rows_written) for r in J.ingest_workforce(spark, data_dir(folder), out=str(tmp_path)).collect()}
    con = duck_for(data_dir(folder))
    for t, (read, written) in got.items():
        assert read == written == con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
    # Rerun replaces the copies.
    J.ingest_workforce(spark, data_dir(folder), out=str(tmp_path))
    copy = read_snapshot(spark, current_snapshot(spark, str(tmp_path / "ingest_workforce")), "employees")
    assert copy.count() == got["employees"][0]
    assert copy.filter(F.col("last_name").endswith(" ")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_apply_staff_requests_judges_every_request_once(spark, folder, tmp_path):
    base = data_dir(folder)
    got = J.apply_staff_requests(spark, base, out=str(tmp_path))
    con = duck_for(base)
    n = con.execute("SELECT count(DISTINCT req_id) FROM staff_requests").fetchone()[0]
    assert got.count() == n == got.select("req_id").distinct().count()
    known = {e for (e,) in con.execute("SELECT eid FROM employees UNION SELECT eid FROM paychecks").fetchall() if e is not None}
    top = max(known)
    folder_out = current_snapshot(spark, str(tmp_path / "apply_staff_requests"))
    employees = read_snapshot(spark, folder_out, "employees")
    hired = got.filter((F.col("kind") == "HIRE") & (F.col("status") == "ACCEPTED")).count()
    # New ids run on from the largest id ever used; later dismissals may remove some again.
    new_ids = {r.eid for r in employees.filter(F.col("eid") > top).select("eid").distinct().collect()}
    assert new_ids <= set(range(top + 1, top + hired + 1))


def test_nobody_takes_over_the_id_of_a_person_who_left(spark, tmp_path):
    """Made-up queue: the person with the largest id leaves in one year, and the next year someone is hired.

    What was asked for them before they left still counts, and person 1 moves twice in a year.
    """
    folder = str(tmp_path / "in")
    person = ("A", "B", None, 1, 1, None, None, None, datetime(2020, 1, 1).date(), "C", None, "S", "1", None)
    rows = {
        "employees": [(1, *person), (50, *person)],
        "departments": [(1, "Main", 1, "C", None, "S", "1", None)],
        "vacancies": [(1, 1, 5), (2, 1, 5), (3, 1, 5)],
        "positions": [(1, "Clerk", None, "Staff")],
        "pay_categories": [("Staff", 10, 20)],
        "paychecks": [(50, datetime(2024, 1, 1).date(), None, None)],
        "staff_requests": [
            (1, datetime(2024, 6, 5), "DISMISS", 50, None, None, None, None, None, None, None),
            (3, datetime(2024, 1, 5), "TRANSFER", 50, None, None, 2, 1, None, None, None),
            (4, datetime(2024, 2, 5), "PAY_FILL", 50, None, None, None, None, None, 2024, None),
            (5, datetime(2024, 7, 5), "TRANSFER", 50, None, None, 2, 1, None, None, None),
            (6, datetime(2024, 8, 5), "DISMISS", 50, None, None, None, None, None, None, None),
            (7, datetime(2024, 9, 5), "TRANSFER", 1, None, None, 3, 1, None, None, None),
            (8, datetime(2024, 3, 5), "TRANSFER", 1, None, None, 2, 1, None, None, None),
            (2, datetime(2025, 1, 5), "HIRE", None, "New", "Name", 1, 1, None, None, None),
        ],
    }
    for name, found in rows.items():
        fields = SCHEMAS[name].fields
        money = [f.name for f in fields if f.dataType.typeName() == "decimal"]
        found = [tuple(Decimal(v) if f.name in money and v is not None else v for f, v in zip(fields, r)) for r in found]
        spark.createDataFrame(found, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    got = J.apply_staff_requests(spark, folder, out=str(tmp_path))
    refused = {r.req_id: r.status for r in got.collect() if r.status != "ACCEPTED"}
    assert (got.count(), refused) == (8, {5: "NO_DATA_FOUND", 6: "NO_DATA_FOUND"})
    employees = read_snapshot(spark, current_snapshot(spark, str(tmp_path / "apply_staff_requests")), "employees")
    assert {(r.eid, r.first_name, r.position_id) for r in employees.collect()} == {(1, "A", 3), (51, "New", 1)}
