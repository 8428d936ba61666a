"""Board operators against DuckDB, and log replay against a plain Python replay."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rosterlab.operators import grid, moves
from rosterlab.plans import jobs as J
from rosterlab.plans import queries as Q
from rosterlab.sources.tables import load_table
from tests.conftest import assert_same, data_dir, duck_for, rows_of

CASES = [
    (Q.diagonal_targets, grid.DIAGONAL_TARGETS_SQL),
    (Q.pawn_targets, grid.PAWN_TARGETS_SQL),
    (Q.attacked_pieces, grid.ATTACKED_PIECES_SQL),
    (Q.board_collisions, grid.BOARD_COLLISIONS_SQL),
    (Q.moves_per_board_day, grid.MOVES_PER_BOARD_DAY_SQL),
    (Q.piece_activity, grid.PIECE_ACTIVITY_SQL),
    (Q.last_cell_per_piece, grid.LAST_CELL_PER_PIECE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck_for(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moves_validation(spark, folder):
    base = data_dir(folder)
    assert_same(J.moves_validation(spark, base), duck_for(base), grid.MOVES_VALIDATION_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_move_batch(spark, folder):
    base = data_dir(folder)
    assert_same(J.apply_move_batch(spark, base), duck_for(base), moves.APPLY_MOVE_BATCH_SQL)
    out, new = moves.apply_move_batch(
        load_table(spark, base, "moves"), load_table(spark, base, "placements"), load_table(spark, base, "chessmen"),
        datetime(2026, 12, 31), datetime(2027, 1, 1),
    )
    assert_same(out, duck_for(base), moves.APPLY_MOVE_BATCH_SQL)
    # Applying the outcomes by hand to the stored position gives the new snapshot.
    pl = {(r.board_id, r.cid): (r.x, r.y) for r in load_table(spark, base, "placements").collect()}
    ms = {r.move_id: r for r in load_table(spark, base, "moves").collect()}
    for o in out.collect():
        if o.status in ("MOVED", "CAPTURED"):
            m = ms[o.move_id]
            pl[(o.board_id, o.cid)] = (m.x, m.y)
        if o.status == "CAPTURED":
            del pl[(o.board_id, o.captured_cid)]
    assert sorted(pl.items()) == sorted(((r.board_id, r.cid), (r.x, r.y)) for r in new.collect())


def _brute_replay(placements, chessmen, move_rows):
    colour = {}
    for r in chessmen:
        colour.setdefault((r.board_id, r.cid), r.fcolor.rstrip(" ") if r.fcolor is not None else None)
    boards = {}
    for r in placements:
        boards.setdefault(r.board_id, {})[r.cid] = (r.x, r.y)
    seen, log = set(), []
    for m in sorted(move_rows, key=lambda m: (m.board_id, m.moved_at, m.move_id)):
        if m.move_id not in seen:
            seen.add(m.move_id)
            log.append(m)
    status = {}
    for m in log:
        pos = boards.setdefault(m.board_id, {})
        if m.cid not in pos:
            status[m.move_id] = "UNKNOWN_PIECE"
        elif m.x is None or m.y is None:
            status[m.move_id] = "BAD_CELL"
        else:
            here = sorted(c for c, cell in pos.items() if cell == (m.x, m.y))
            if not here:
                pos[m.cid] = (m.x, m.y)
                status[m.move_id] = "MOVED"
            else:
                occ = here[0]
                a, o = colour.get((m.board_id, m.cid)), colour.get((m.board_id, occ))
                if occ != m.cid and a is not None and o is not None and a != o:
                    del pos[occ]
                    pos[m.cid] = (m.x, m.y)
                    status[m.move_id] = "CAPTURED"
                else:
                    status[m.move_id] = "OWN_PIECE"
    flat = {(b, c): cell for b, pos in boards.items() for c, cell in pos.items()}
    return flat, status


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_plain_replay(spark, folder):
    base = data_dir(folder)
    mv, pl, ch = (load_table(spark, base, t) for t in ("moves", "placements", "chessmen"))
    replayed = moves.replay_moves(mv, pl, ch, partitions=4).cache()
    want_pos, want_status = _brute_replay(pl.collect(), ch.collect(), mv.collect())
    got_pos = {(r.board_id, r.cid): (r.x, r.y) for r in moves.final_positions(replayed).collect()}
    got_status = {r.move_id: r.status for r in moves.replay_outcomes(replayed).collect()}
    assert got_pos == want_pos
    assert got_status == want_status


def test_long_logs_in_segments_give_the_same_replay(spark, monkeypatch):
    base = data_dir("odd")
    tables = [load_table(spark, base, t) for t in ("moves", "placements", "chessmen")]
    assert moves._segment_cuts(tables[0]) == {}
    want_pos, want_status = _brute_replay(*(t.collect() for t in (tables[1], tables[2], tables[0])))
    threats = sorted(map(tuple, moves.pawn_threats_after_move(*tables).collect()))
    monkeypatch.setattr(moves, "SEGMENT_MOVES", 60)
    cuts = moves._segment_cuts(tables[0])
    assert sum(map(len, cuts.values())) > 10
    replayed = moves.replay_moves(*tables).cache()
    assert {(r.board_id, r.cid): (r.x, r.y) for r in moves.final_positions(replayed).collect()} == want_pos
    assert {r.move_id: r.status for r in moves.replay_outcomes(replayed).collect()} == want_status
    assert sorted(map(tuple, moves.pawn_threats_after_move(*tables).collect())) == threats


def test_a_log_is_read_three_times_to_cut_and_replay_it(spark, monkeypatch):
    # Rows in no order, with repeated moves and missing cells.
    log, placed, men = (load_table(spark, data_dir("odd"), t) for t in ("moves", "placements", "chessmen"))
    want_pos, want_status = _brute_replay(placed.collect(), men.collect(), log.collect())
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    monkeypatch.setattr(moves, "SEGMENT_MOVES", 60)
    replayed = moves.replay_moves(log.mapInPandas(counted, log.schema), placed, men).collect()
    # To measure the logs, to take out the long ones, and to replay all.
    assert read.value == 3 * log.count()
    assert {(r.board_id, r.cid): (r.x, r.y) for r in replayed if r.kind == "final" and r.segment == 0} == want_pos
    assert {r.move_id: r.status for r in replayed if r.kind == "outcome"} == want_status


def _reach(kind, colour, cell, occupied):
    """Cells that a piece may go to without and with a capture, by walking from its cell."""
    x, y = "abcdefgh".find(cell[0]), "12345678".find(cell[1])
    at = lambda x, y: ("abcdefgh"[x], "12345678"[y]) if 0 <= x < 8 and 0 <= y < 8 else None
    straight, slanted = [(0, 1), (0, -1), (1, 0), (-1, 0)], [(1, 1), (1, -1), (-1, 1), (-1, -1)]
    leaps = {"king": straight + slanted, "knight": [(a, b) for a in (-2, -1, 1, 2) for b in (-2, -1, 1, 2) if abs(a) != abs(b)]}
    if kind in leaps:
        cells = {at(x + a, y + b) for a, b in leaps[kind]}
        return cells, cells
    if kind == "pawn" and colour in ("white", "black"):
        up, home = (1, 1) if colour == "white" else (-1, 6)
        ahead = {at(x, y + up)} | ({at(x, y + 2 * up)} if y == home and at(x, y + up) not in occupied else set())
        return ahead, {at(x - 1, y + up), at(x + 1, y + up)}
    cells = set()
    for a, b in {"rook": straight, "bishop": slanted, "queen": straight + slanted}.get(kind, []):
        n = 1
        while (cell := at(x + n * a, y + n * b)) and cell not in occupied:
            cells.add(cell)
            n += 1
        cells.add(cell)
    return cells, cells


def test_game_record_equals_a_walk_over_the_board(spark):
    base = data_dir("odd")
    mv, pl, ch = (load_table(spark, base, t) for t in ("moves", "placements", "chessmen"))
    men = {(r.board_id, r.cid): (r.fcolor and r.fcolor.rstrip(" "), r.ftype.rstrip(" ")) for r in ch.collect()}
    _, status = _brute_replay(pl.collect(), ch.collect(), mv.collect())
    boards, want = {}, []
    for r in pl.collect():
        boards.setdefault(r.board_id, {})[r.cid] = (r.x, r.y)
    for m in sorted({r.move_id: r for r in mv.collect()}.values(), key=lambda m: (m.moved_at, m.move_id)):
        if status[m.move_id] not in ("MOVED", "CAPTURED"):
            continue
        position = boards[m.board_id]
        old, new = position[m.cid], (m.x, m.y)
        taken = min((c for c, cell in position.items() if cell == new), default=None)
        colour, kind = men.get((m.board_id, m.cid), (None, None))
        on_board = all(x in "abcdefgh" and y in "12345678" for x, y in (old, new)) and old != new
        legal = on_board and new in _reach(kind, colour, old, set(position.values()))[taken is not None]
        want.append((m.move_id, m.board_id, m.cid, *old, *new, taken, legal))
        position.pop(taken, None)
        position[m.cid] = new
    got = [tuple(r) for r in moves.game_record(mv, pl, ch).collect()]
    assert sorted(got) == sorted(want) and {r[-1] for r in want} == {True, False}


@pytest.mark.parametrize("at", [datetime(2023, 1, 1), datetime(2025, 7, 1), datetime(2030, 1, 1)])
def test_positions_at_a_time_match_plain_replay(spark, at):
    base = data_dir("odd")
    mv, pl, ch = (load_table(spark, base, t) for t in ("moves", "placements", "chessmen"))
    # Rows come back in local time, as naive datetimes; compare in microseconds since 1970.
    past = mv.filter(F.unix_micros("moved_at") <= int(at.replace(tzinfo=timezone.utc).timestamp() * 1_000_000))
    want, _ = _brute_replay(pl.collect(), ch.collect(), past.collect())
    got = J.board_snapshot_at(spark, base, at.replace(tzinfo=timezone.utc)).collect()
    assert len(got) == len(want) and {(r.board_id, r.cid): (r.x, r.y) for r in got} == want


def test_a_move_at_the_asked_time_counts(spark):
    moment = datetime(2025, 7, 1, tzinfo=timezone.utc)
    mv = spark.createDataFrame(
        [(1, 1, 1, "b", "2", moment), (2, 1, 1, "c", "3", moment + timedelta(microseconds=1))],
        "move_id bigint, board_id bigint, cid int, x string, y string, moved_at timestamp",
    )
    pl = spark.createDataFrame([(1, 1, "a", "1"), (2, 1, "h", "8")], "board_id bigint, cid int, x string, y string")
    ch = spark.createDataFrame([(1, 1, "white ", "pawn  ")], "board_id bigint, cid int, fcolor string, ftype string")
    assert rows_of(moves.positions_at(mv, pl, ch, moment)) == rows_of(
        spark.createDataFrame([(1, 1, "b", "2"), (2, 1, "h", "8")], pl.schema)
    )


def test_pawn_threats_equal_the_diagonals_after_each_move(spark):
    """Each accepted pawn move is judged anew on the position that a replay up to it leaves."""
    base = data_dir("odd")
    mv, pl, ch = (load_table(spark, base, t) for t in ("moves", "placements", "chessmen"))
    few = [r.board_id for r in mv.groupBy("board_id").count().orderBy("count", "board_id").limit(12).collect()]
    mv, pl, ch = (t.filter(F.col("board_id").isin(few)) for t in (mv, pl, ch))
    men = {(r.board_id, r.cid): (r.fcolor and r.fcolor.rstrip(" "), r.ftype.rstrip(" ")) for r in ch.collect()}
    log = sorted({r.move_id: r for r in mv.collect()}.values(), key=lambda m: (m.moved_at, m.move_id))
    start = pl.collect()
    want = []
    for board in few:
        here, own = [r for r in start if r.board_id == board], [m for m in log if m.board_id == board]
        for n, m in enumerate(own, 1):
            position, status = _brute_replay(here, _men_rows(men, board), own[:n])
            colour, kind = men.get((board, m.cid), (None, None))
            if status[m.move_id] not in ("MOVED", "CAPTURED") or kind != "pawn" or colour not in ("white", "black"):
                continue
            rank = ord(m.y) + (1 if colour == "white" else -1)
            for (_, c), (x, y) in position.items():
                other, other_kind = men.get((board, c), (None, None))
                if other not in (None, colour) and ord(y) == rank and abs(ord(x) - ord(m.x)) == 1:
                    want.append((m.move_id, board, m.cid, c, other_kind, x, y))
    got = [tuple(r) for r in moves.pawn_threats_after_move(mv, pl, ch).collect()]
    assert want and sorted(got) == sorted(want)


def _men_rows(men, board):
    return [Row(board_id=b, cid=c, fcolor=f, ftype=t) for (b, c), (f, t) in men.items() if b == board]


def test_attacks_are_blocked_by_the_first_piece_on_a_line(spark):
    men = [
        (1, "white", "rook", "a", "1"), (2, None, "pawn", "a", "3"), (3, "black", "king", "a", "5"),
        (4, "black", "queen", "d", "4"), (5, "black", "knight", "d", "1"), (6, "white", "pawn", "d", "1"),
        (7, "white", "bishop", "i", "1"), (8, "white", "pawn", "c", "3"), (9, "red", "pawn", "b", "2"),
    ]
    placements = spark.createDataFrame([(1, c, x, y) for c, _, _, x, y in men], "board_id bigint, cid int, x string, y string")
    chessmen = spark.createDataFrame([(1, c, f"{k} " if k else k, t) for c, k, t, _, _ in men], "board_id bigint, cid int, fcolor string, ftype string")
    got = {r.cid: (r.n_attackers, r.n_defenders) for r in grid.attacked_pieces(placements, chessmen).collect()}
    # The piece without a colour shields the king; the pawn on c3 shields the one on b2 from the queen, not from the knight.
    assert got == {4: (1, 0), 5: (1, 1), 6: (1, 1), 8: (2, 0), 9: (1, 0)}
