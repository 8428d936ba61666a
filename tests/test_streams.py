"""Streaming queries: final results equal the batch queries, and restarts add nothing."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from rosterlab.operators import grid, payroll, requests
from rosterlab.operators import moves as M
from rosterlab.plans import streams as St
from rosterlab.sources.schemas import SCHEMAS
from rosterlab.sources.tables import load_table
from rosterlab.streaming import moves as feed
from tests.conftest import assert_same, data_dir, duck_for, rows_of

CASES = [
    (St.payroll_stream_totals, payroll.PAYROLL_BY_MONTH_SQL),
    (St.moves_per_board_day_stream, grid.MOVES_PER_BOARD_DAY_SQL),
    (St.staff_requests_stream, requests.STAFF_REQUEST_INTAKE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch_and_restart_adds_nothing(spark, folder, query, sql, tmp_path):
    base = data_dir(folder)
    first = query(spark, base, out=str(tmp_path))
    assert_same(first, duck_for(base), sql)
    again = query(spark, base, out=str(tmp_path))
    assert rows_of(again) == rows_of(first)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hire_stream_equals_batch_admission(spark, folder, tmp_path):
    base = data_dir(folder)
    got = St.hire_stream(spark, base, out=str(tmp_path))
    assert_same(got, duck_for(base), requests.ADMIT_BY_QUOTA_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_moves_stream_equals_replay(spark, folder, tmp_path):
    base = data_dir(folder)
    got = St.moves_stream(spark, base, out=str(tmp_path))
    want = M.final_positions(
        M.replay_moves(*(load_table(spark, base, t) for t in ("moves", "placements", "chessmen")))
    )
    assert rows_of(got) == rows_of(want)


def _split_feed(base: str, folder, parts: int = 4) -> str:
    """Copy the tables, with moves, paychecks and requests split into files in stored order."""
    import os
    import shutil

    import pyarrow.parquet as pq

    folder.mkdir(parents=True, exist_ok=True)
    for t in ("placements", "chessmen", "employees", "vacancies"):
        shutil.copy(os.path.join(base, f"{t}.parquet"), folder / f"{t}.parquet")
    for t in ("moves", "paychecks", "staff_requests"):
        table = pq.read_table(os.path.join(base, f"{t}.parquet"))
        out = folder / f"{t}.parquet"
        out.mkdir()
        step = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), out / f"part-{i:05d}.parquet")
    return str(folder)


def _arrival_order_admission(base, parts=4):
    """Admission judged slice by slice in stored order, as the stream sees the feed."""
    import os

    import pyarrow.parquet as pq

    reqs = pq.read_table(os.path.join(base, "staff_requests.parquet")).to_pylist()
    emps = pq.read_table(os.path.join(base, "employees.parquet")).to_pylist()
    vacs = pq.read_table(os.path.join(base, "vacancies.parquet")).to_pylist()
    quota = {}
    for v in vacs:
        key = (v["dep_id"], v["position_id"])
        quota[key] = max(quota.get(key, v["quantity"]), v["quantity"])
    heads = {}
    for e in emps:
        if e["dep_id"] is not None:
            heads.setdefault((e["dep_id"], e["position_id"]), set()).add(e["eid"])
    step = -(-len(reqs) // parts)
    seen, judged, out = set(), {}, {}
    for k in range(parts):
        batch = reqs[k * step:(k + 1) * step]
        kept = {}
        for r in batch:
            if r["req_id"] not in seen:
                kept.setdefault(r["req_id"], r)
        seen.update(kept)
        hires = sorted((r for r in kept.values() if r["kind"].strip().upper() == "HIRE"),
                       key=lambda r: (r["requested_at"], r["req_id"]))
        for r in hires:
            slot = (r["dep_id"], r["position_id"])
            if None in slot or slot not in quota:
                out[r["req_id"]] = "NO_SUCH_SLOT"
                continue
            judged[slot] = judged.get(slot, 0) + 1
            ok = len(heads.get(slot, ())) + judged[slot] <= max(quota[slot], 1)
            out[r["req_id"]] = "ACCEPTED" if ok else "NO_VACANCY"
    return out


def _write_feed(spark, folder, name, files):
    """Each list of rows becomes a file; later files are seen later."""
    import os
    import time

    import pyarrow.parquet as pq

    (folder / f"{name}.parquet").mkdir(parents=True)
    for n, rows in enumerate(files):
        path = folder / f"{name}.parquet" / f"part-{n}.parquet"
        pq.write_table(spark.createDataFrame(rows, SCHEMAS[name]).toArrow(), path)
        os.utime(path, (time.time() - 100 + n, time.time() - 100 + n))


def test_first_time_rows_count_however_late(spark, tmp_path):
    # Made-up pay rows and requests: the second file holds rows of half a year before, and a repeat.
    row = (1, date(2026, 12, 1), Decimal(10), None)
    _write_feed(spark, tmp_path, "paychecks", [[row], [(2, date(2026, 1, 1), Decimal(5), None), row]])
    totals = St.payroll_stream_totals(spark, str(tmp_path), out=str(tmp_path / "out"), max_files=1)
    assert {(r.month, r.n_rows) for r in totals.collect()} == {(date(2026, 12, 1), 1), (date(2026, 1, 1), 1)}
    ask = lambda n, at: (n, at, "DISMISS", n, None, None, None, None, None, None, None)
    new, old = ask(1, datetime(2026, 12, 1)), ask(2, datetime(2026, 6, 1))
    _write_feed(spark, tmp_path, "staff_requests", [[new], [old, new]])
    got = St.staff_requests_stream(spark, str(tmp_path), out=str(tmp_path / "out"), max_files=1)
    assert sorted(r.req_id for r in got.collect()) == [1, 2]


def test_moves_six_hours_late_count_and_all_outcomes_are_stored(spark, tmp_path):
    # Made-up moves of one piece; the second file holds one exactly six hours late.
    noon = datetime(2026, 5, 1, 12)
    move = lambda n, y, at: (n, 1, 1, "a", y, at)
    _write_feed(spark, tmp_path, "moves", [[move(2, "3", noon)], [move(1, "2", noon - timedelta(hours=6))]])
    spark.createDataFrame([(1, 1, "a", "1")], SCHEMAS["placements"]).write.parquet(str(tmp_path / "placements.parquet"))
    spark.createDataFrame([(1, 1, "white ", "pawn  ")], SCHEMAS["chessmen"]).write.parquet(str(tmp_path / "chessmen.parquet"))
    days = St.moves_per_board_day_stream(spark, str(tmp_path), out=str(tmp_path / "out"), max_files=1)
    assert [r.n_moves for r in days.collect()] == [2]
    end = St.moves_stream(spark, str(tmp_path), out=str(tmp_path / "out"), max_files=1)
    assert [(r.cid, r.y) for r in end.collect()] == [(1, "3")]
    stored = next((tmp_path / "out" / "moves_stream").iterdir())
    held = spark.read.parquet(str(stored / "held_outcomes"))
    assert sorted(r.move_id for r in held.collect()) == [1, 2]


def test_repeated_moves_count_once_and_seen_moves_are_not_kept_in_memory(spark, tmp_path):
    # Made-up moves of one piece, of which the second file repeats one above and one below the lateness limit.
    noon = datetime(2026, 5, 1, 12)
    move = lambda n, y, hours: (n, 1, 1, "a", y, noon + timedelta(hours=hours))
    first = [move(1, "2", 0), move(2, "3", 10), move(3, "4", 11)]
    _write_feed(spark, tmp_path, "moves", [first, [first[0], first[1], move(4, "5", 12)], [first[2], move(5, "6", 24)]])
    spark.createDataFrame([(1, 1, "a", "1")], SCHEMAS["placements"]).write.parquet(str(tmp_path / "placements.parquet"))
    spark.createDataFrame([(1, 1, "white ", "pawn  ")], SCHEMAS["chessmen"]).write.parquet(str(tmp_path / "chessmen.parquet"))
    days = St.moves_per_board_day_stream(spark, str(tmp_path), out=str(tmp_path / "out"), max_files=1)
    assert {(r.day, r.n_moves) for r in days.collect()} == {(date(2026, 5, 1), 3), (date(2026, 5, 2), 2)}
    end = St.moves_stream(spark, str(tmp_path), out=str(tmp_path / "out"), max_files=1)
    assert [(r.cid, r.y) for r in end.collect()] == [(1, "6")]
    stored = next((tmp_path / "out" / "moves_stream").iterdir())
    judged = [r.move_id for t in ("outcomes", "held_outcomes") for r in spark.read.parquet(str(stored / t)).collect()]
    assert sorted(judged) == [1, 2, 3, 4, 5]
    # Spark keeps a stream's state in the memory of its workers, with a copy in this folder.
    assert not [*(tmp_path / "out").glob("*/*/_checkpoint/state")]


def test_arrived_moves_are_read_once_for_each_use(spark, tmp_path, monkeypatch):
    # Made-up moves: board 1 has due and held-back ones, a repeat and a missing cell; board 2 only a held-back one; board 3 none.
    noon = datetime(2026, 5, 1, 12)
    move = lambda n, board, y, hours: (n, board, 1, "a", y, noon + timedelta(hours=hours))
    rows = [move(1, 1, "2", 0), move(1, 1, "2", 0), move(2, 1, None, 1), move(3, 1, "4", 12), move(4, 2, "5", 12)]
    _write_feed(spark, tmp_path, "moves", [rows])
    spark.createDataFrame([(b, 1, "a", "1") for b in (1, 2, 3)], SCHEMAS["placements"]).write.parquet(str(tmp_path / "placements.parquet"))
    spark.createDataFrame([(1, 1, "white ", "pawn  ")], SCHEMAS["chessmen"]).write.parquet(str(tmp_path / "chessmen.parquet"))
    read, store = spark.sparkContext.accumulator(0), feed.stored_batch

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    def stored_batch(df, path, batch_id):
        stored = store(df, path, batch_id)
        return stored.mapInPandas(counted, stored.schema) if path.endswith("/arrived") else stored

    monkeypatch.setattr(feed, "stored_batch", stored_batch)
    end = St.moves_stream(spark, str(tmp_path), out=str(tmp_path / "out"))
    assert {(r.board_id, r.y) for r in end.collect()} == {(1, "4"), (2, "5"), (3, "1")}
    folder = next((tmp_path / "out" / "moves_stream").iterdir())
    judged = {t: sorted((r.move_id, r.status) for r in spark.read.parquet(str(folder / t)).collect()) for t in ("outcomes", "held_outcomes")}
    assert judged == {"outcomes": [(1, "MOVED"), (2, "BAD_CELL")], "held_outcomes": [(3, "MOVED"), (4, "MOVED")]}
    # To find the boards with due moves, to measure their logs, to replay them, and to hold the others back.
    assert read.value <= 4 * len(rows)
