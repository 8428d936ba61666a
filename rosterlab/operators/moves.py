"""Applying move requests to the boards: one batch at a time, or a whole log in order.

A move of piece ``cid`` to cell ``(x, y)`` is judged against the cell's
occupant (the smallest cid there): an empty cell gives MOVED; an occupant of
the other colour (both colours known) is captured: CAPTURED; anything else,
including the mover's own cell, is OWN_PIECE and changes nothing. A piece not on
the board is UNKNOWN_PIECE and a NULL cell is BAD_CELL. Captured pieces keep
their ``chessmen`` row.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlab.functions.spreading import never_broadcast
from rosterlab.functions.text import rtrim
from rosterlab.session import cut_lineage

# Functions of this module run inside Python workers; pickling them by value lets
# executors run them without the package installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOME_SCHEMA = "move_id bigint, board_id bigint, cid int, status string, captured_cid int"


def _colours(chessmen: DataFrame) -> DataFrame:
    return never_broadcast(chessmen.select("board_id", "cid", rtrim("fcolor").alias("colour")))


def apply_move_batch(
    moves: DataFrame, placements: DataFrame, chessmen: DataFrame, start: datetime, end: datetime
) -> tuple[DataFrame, DataFrame]:
    """Judge and apply the moves with ``start <= moved_at < end``; one request per board.

    Returns ``(outcomes, new_placements)``.
    """
    outcomes = judge_move_batch(moves, placements, chessmen, start, end)
    return outcomes.drop("x", "y"), placements_after(placements, outcomes)


def judge_move_batch(
    moves: DataFrame, placements: DataFrame, chessmen: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Outcome of every move with ``start <= moved_at < end``, with its target cell.

    Every board with several requests in the batch gets DUPLICATE_REQUEST for
    all of them, so the accepted moves of one batch never interact and the whole
    batch is a handful of equi-joins.
    """
    batch = moves.filter((F.col("moved_at") >= F.lit(start)) & (F.col("moved_at") < F.lit(end))).dropDuplicates(
        ["move_id"]
    )
    per_board = batch.groupBy("board_id").agg(F.count(F.lit(1)).alias("_n"))
    boards = batch.select("board_id").distinct()
    placements = placements.join(boards, "board_id", "left_semi")
    colours = _colours(chessmen.join(boards, "board_id", "left_semi"))
    movers = placements.select("board_id", "cid", F.lit(True).alias("_on_board")).join(
        colours, ["board_id", "cid"], "left"
    )
    occupants = (
        placements.groupBy("board_id", "x", "y")
        .agg(F.min("cid").alias("_occ"))
        .join(colours.withColumnRenamed("cid", "_occ").withColumnRenamed("colour", "_occ_colour"), ["board_id", "_occ"], "left")
    )
    judged = (
        batch.join(per_board, "board_id")
        .join(movers, ["board_id", "cid"], "left")
        .join(occupants, ["board_id", "x", "y"], "left")
    )
    captures = (
        F.col("_occ").isNotNull()
        & (F.col("_occ") != F.col("cid"))
        & F.col("colour").isNotNull()
        & F.col("_occ_colour").isNotNull()
        & (F.col("colour") != F.col("_occ_colour"))
    )
    status = (
        F.when(F.col("_n") > 1, "DUPLICATE_REQUEST")
        .when(F.col("_on_board").isNull(), "UNKNOWN_PIECE")
        .when(F.col("x").isNull() | F.col("y").isNull(), "BAD_CELL")
        .when(F.col("_occ").isNull(), "MOVED")
        .when(captures, "CAPTURED")
        .otherwise("OWN_PIECE")
    )
    outcomes = judged.select(
        "move_id", "board_id", "cid", "x", "y", status.alias("status"),
        F.when(status == "CAPTURED", F.col("_occ")).alias("captured_cid"),
    )
    return outcomes.select("move_id", "board_id", "cid", "status", "captured_cid", "x", "y")


def placements_after(placements: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The position after a batch: movers on their target cells, captured pieces removed.

    ``outcomes`` carries the target cell (x, y) of every request; a batch has at
    most one accepted move per board, so the edits never conflict.
    """
    changes = outcomes.filter(F.col("status").isin("MOVED", "CAPTURED"))
    edits = changes.select(
        "board_id", "cid", F.col("x").alias("_nx"), F.col("y").alias("_ny"), F.lit(False).alias("_drop")
    ).unionByName(
        changes.filter(F.col("status") == "CAPTURED").select(
            "board_id", F.col("captured_cid").alias("cid"), F.lit(None).cast("string").alias("_nx"),
            F.lit(None).cast("string").alias("_ny"), F.lit(True).alias("_drop"),
        )
    )
    return (
        placements.join(edits, ["board_id", "cid"], "left")
        .filter(~F.coalesce(F.col("_drop"), F.lit(False)))
        .select("board_id", "cid", F.coalesce("_nx", "x").alias("x"), F.coalesce("_ny", "y").alias("y"))
    )


APPLY_MOVE_BATCH_SQL = """
WITH b AS (SELECT DISTINCT ON (move_id) * FROM moves
           WHERE moved_at >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND moved_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'),
n AS (SELECT board_id, count(*) AS n FROM b GROUP BY 1),
col AS (SELECT DISTINCT ON (board_id, cid) board_id, cid, rtrim(fcolor) AS colour FROM chessmen),
occ AS (SELECT board_id, x, y, min(cid) AS occ FROM placements GROUP BY ALL),
j AS (
  SELECT b.move_id, b.board_id, b.cid, n.n, p.cid AS on_board, b.x, b.y, mc.colour, o.occ, oc.colour AS occ_colour
  FROM b JOIN n ON b.board_id = n.board_id
  LEFT JOIN placements p ON p.board_id = b.board_id AND p.cid = b.cid
  LEFT JOIN col mc ON mc.board_id = b.board_id AND mc.cid = b.cid
  LEFT JOIN occ o ON o.board_id = b.board_id AND o.x = b.x AND o.y = b.y
  LEFT JOIN col oc ON oc.board_id = b.board_id AND oc.cid = o.occ),
s AS (SELECT *, CASE WHEN n > 1 THEN 'DUPLICATE_REQUEST' WHEN on_board IS NULL THEN 'UNKNOWN_PIECE'
         WHEN x IS NULL OR y IS NULL THEN 'BAD_CELL' WHEN occ IS NULL THEN 'MOVED'
         WHEN occ <> cid AND colour IS NOT NULL AND occ_colour IS NOT NULL AND colour <> occ_colour THEN 'CAPTURED'
         ELSE 'OWN_PIECE' END AS status FROM j)
SELECT move_id, board_id, cid, status, CASE WHEN status = 'CAPTURED' THEN occ END AS captured_cid FROM s
"""


# Replaying whole logs -------------------------------------------------------------

REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),  # 'outcome' or 'final'
        T.StructField("move_id", T.LongType()),
        T.StructField("board_id", T.LongType()),
        T.StructField("cid", T.IntegerType()),
        T.StructField("x", T.StringType()),
        T.StructField("y", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("captured_cid", T.IntegerType()),
        T.StructField("segment", T.IntegerType()),
    ]
)

#: A board's log is cut into segments of about this many moves, or of ``LARGEST_SHARE`` of all
#: moves if that is more. So there are never more than a few hundred segments beyond one a board.
SEGMENT_MOVES = 10_000
LARGEST_SHARE = 1 / 200

#: The pieces of a board: (cid, x, y).
Pieces = frozenset[tuple[int, str, str]]


class _Position:
    """The pieces of one board while its moves are replayed."""

    def __init__(self, board: int, segment: int):
        self.board, self.segment = board, segment
        self.cells: dict[int, tuple] = {}
        self.occupants: dict[tuple, set] = {}
        self.colour: dict[int, str | None] = {}
        self.kind: dict[int, str | None] = {}

    def place(self, cid: int, cell: tuple) -> None:
        old = self.cells.get(cid)
        if old is not None:
            self.occupants[old].discard(cid)
        self.cells[cid] = cell
        self.occupants.setdefault(cell, set()).add(cid)

    def opposed(self, a: int, b: int) -> bool:
        mine, theirs = self.colour.get(a), self.colour.get(b)
        return mine is not None and theirs is not None and mine != theirs

    def play(self, cid: int, cell: tuple) -> tuple[str, int | None]:
        """Apply one move; returns its status and the captured piece."""
        if cid not in self.cells:
            return "UNKNOWN_PIECE", None
        if None in cell:
            return "BAD_CELL", None
        here = self.occupants.get(cell)
        if not here:
            self.place(cid, cell)
            return "MOVED", None
        taken = min(here)
        if taken == cid or not self.opposed(cid, taken):
            return "OWN_PIECE", None
        self.occupants[self.cells.pop(taken)].discard(taken)
        self.place(cid, cell)
        return "CAPTURED", taken

    def threatened_by(self, cid: int) -> list[int]:
        """Opposing pieces on the two forward diagonal cells of ``cid``."""
        step = {"white": 1, "black": -1}.get(self.colour.get(cid))
        if step is None:
            return []
        x, y = map(_code, self.cells[cid])
        return [
            c for c, (cx, cy) in self.cells.items()
            if _code(cy) == y + step and abs(_code(cx) - x) == 1 and self.opposed(cid, c)
        ]


def _code(text: str) -> int:
    return ord(text[0]) if text else 0


def _text(value: object) -> str | None:
    """A text cell of an Arrow batch; pandas may show a missing one as NaN."""
    return value if isinstance(value, str) else None


def _played(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[_Position, tuple | None]]:
    """Replay segments whose rows arrive sorted by (board_id, segment, is_move, moved_at, move_id).

    Yields the position after each move with ``(move_id, cid, x, y, status, captured_cid, cell
    before)``, and with None at a segment's end. Only the current board's position (at most 32
    pieces) is held; the rows themselves stream through in Arrow batches.
    """
    at: _Position | None = None
    for pdf in batches:
        columns = ("board_id", "segment", "is_move", "move_id", "cid", "x", "y", "colour", "ftype")
        for board, segment, is_move, move_id, cid, x, y, colour, kind in zip(*(pdf[c] for c in columns)):
            if at is None or board != at.board or segment != at.segment:
                if at is not None:
                    yield at, None
                at = _Position(int(board), int(segment))
            cid, x, y = int(cid), _text(x), _text(y)
            if is_move:
                old = at.cells.get(cid)
                status, taken = at.play(cid, (x, y))
                yield at, (int(move_id), cid, x, y, status, taken, old)
            else:
                at.place(cid, (x, y))
                at.colour[cid], at.kind[cid] = _text(colour), _text(kind)
    if at is not None:
        yield at, None


def _replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per move with its outcome, and one per piece left on a board."""
    out: list[tuple] = []
    for at, move in _played(batches):
        if move is None:
            out.extend(("final", None, at.board, c, x, y, None, None, at.segment) for c, (x, y) in at.cells.items())
        else:
            move_id, cid, x, y, status, taken, _ = move
            out.append(("outcome", move_id, at.board, cid, x, y, status, taken, at.segment))
        if len(out) >= 10_000:
            yield _frame(out)
            out = []
    if out:
        yield _frame(out)


def _threats_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per accepted pawn move and piece that the pawn threatens right after it."""
    columns = ["move_id", "board_id", "source_cid", "cid", "ftype", "x", "y"]
    out: list[tuple] = []
    for at, move in _played(batches):
        if move is None or move[4] not in ("MOVED", "CAPTURED") or at.kind.get(move[1]) != "pawn":
            continue
        move_id, pawn = move[:2]
        out.extend((move_id, at.board, pawn, c, at.kind[c], *at.cells[c]) for c in at.threatened_by(pawn))
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=columns)
            out = []
    if out:
        yield pd.DataFrame(out, columns=columns)


_FILES, _RANKS = "abcdefgh", "12345678"


def _allowed(at: _Position, cid: int, old: tuple, new: tuple, captures: bool) -> bool:
    """Whether chess lets the piece go from ``old`` to ``new``, whoever's turn it is.

    Cells between the two look the same before and after the move.
    """
    if not all(x in _FILES and y in _RANKS and len(x) == len(y) == 1 for x, y in (old, new)):
        return False
    across, up = _code(new[0]) - _code(old[0]), _code(new[1]) - _code(old[1])
    far, near = max(abs(across), abs(up)), min(abs(across), abs(up))
    kind, colour = at.kind.get(cid), at.colour.get(cid)
    if kind == "knight":
        return (far, near) == (2, 1)
    if kind == "king":
        return far == 1
    way = [(chr(_code(old[0]) + across * n // far), chr(_code(old[1]) + up * n // far)) for n in range(1, far)] if near in (0, far) else []
    clear = not any(at.occupants.get(cell) for cell in way)
    if kind == "pawn" and colour in ("white", "black"):
        up = up if colour == "white" else -up
        first = old[1] == ("2" if colour == "white" else "7")
        return (up, abs(across)) == (1, 1) if captures else across == 0 and (up == 1 or (up == 2 and first and clear))
    lines = {"rook": near == 0, "bishop": near == far, "queen": near in (0, far)}
    return far > 0 and clear and lines.get(kind, False)


def _record_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per move that was carried out."""
    columns = ["move_id", "board_id", "cid", "from_x", "from_y", "x", "y", "captured_cid", "legal"]
    out: list[tuple] = []
    for at, move in _played(batches):
        if move is None or move[4] not in ("MOVED", "CAPTURED"):
            continue
        move_id, cid, x, y, _, taken, old = move
        out.append((move_id, at.board, cid, *old, x, y, taken, _allowed(at, cid, old, (x, y), taken is not None)))
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=columns).astype({"captured_cid": "Int32"})
            out = []
    if out:
        yield pd.DataFrame(out, columns=columns).astype({"captured_cid": "Int32"})


def _frame(rows: list[tuple]) -> pd.DataFrame:
    pdf = pd.DataFrame(rows, columns=[f.name for f in REPLAY_SCHEMA.fields])
    pdf["move_id"] = pdf["move_id"].astype("Int64")
    pdf["captured_cid"] = pdf["captured_cid"].astype("Int32")
    pdf["cid"] = pdf["cid"].astype("int32")
    return pdf


def _ends_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pieces left at the end of each segment."""
    for at, move in _played(batches):
        if move is None:
            yield pd.DataFrame([(at.board, at.segment, c, *cell) for c, cell in at.cells.items()], columns=["board_id", "segment", "cid", "x", "y"])


def _long_logs(moves: DataFrame) -> dict[int, int]:
    """For each board whose log is cut, its number of segments.

    A cut board holds at least ``LARGEST_SHARE`` of all moves, so their number is bounded.
    """
    counts = moves.groupBy("board_id").agg(F.count(F.lit(1)).alias("n"))
    size = F.greatest(F.lit(float(SEGMENT_MOVES)), counts.agg(F.sum("n")).scalar() * F.lit(LARGEST_SHARE))
    long = counts.select("board_id", "n", size.alias("size")).filter("n > size")
    return {r.board_id: math.ceil(r.n / r.size) for r in long.collect()}


def _segment_cuts(moves: DataFrame, parts: dict[int, int] | None = None) -> dict[int, list[int]]:
    """For each board with a long log, the times (in microseconds) at which it is cut.

    ``parts`` are the segments by board if known; ``moves`` then needs only the logs of these boards.
    """
    parts = _long_logs(moves) if parts is None else parts
    if not parts:
        return {}
    steps = max(parts.values())
    times = moves.filter(F.col("board_id").isin([*parts])).groupBy("board_id").agg(
        F.percentile_approx(F.unix_micros("moved_at"), [n / steps for n in range(1, steps)]).alias("times")
    )
    return {r.board_id: sorted({r.times[steps * n // parts[r.board_id] - 1] for n in range(1, parts[r.board_id])}) for r in times.collect()}


def _in_segments(moves: DataFrame, cuts: dict[int, list[int]]) -> DataFrame:
    """Add ``segment``: how many cuts of the board lie after a move, so 0 for its last segment."""
    if not cuts:
        return moves.withColumn("segment", F.lit(0))
    table = moves.sparkSession.createDataFrame([*cuts.items()], "board_id bigint, cuts array<bigint>")
    later = F.array_size(F.filter("cuts", lambda c: c > F.unix_micros("moved_at")))
    # Never null, or joins on it would compute it once more to drop nulls.
    return moves.join(F.broadcast(table), "board_id", "left").select(*moves.columns, F.coalesce(later, F.lit(0)).alias("segment"))


def _ordered(log: DataFrame, starts: DataFrame, chessmen: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each segment's start position followed by its moves in ``(moved_at, move_id)`` order.

    Segments are hash-partitioned, and each partition is sorted by segment and time, an
    external sort that spills.
    """
    men = chessmen.select("board_id", "cid", rtrim("fcolor").alias("colour"), rtrim("ftype").alias("ftype"))
    start = starts.join(never_broadcast(men), ["board_id", "cid"], "left").select(
        "board_id", "segment", F.lit(False).alias("is_move"), F.lit(None).cast("timestamp").alias("moved_at"),
        F.lit(None).cast("bigint").alias("move_id"), "cid", "x", "y", "colour", "ftype",
    )
    rows = start.unionByName(
        log.select(
            "board_id", "segment", F.lit(True).alias("is_move"), "moved_at", "move_id", "cid", "x", "y",
            F.lit(None).cast("string").alias("colour"), F.lit(None).cast("string").alias("ftype"),
        )
    )
    key = ("board_id", "segment")
    rows = rows.repartition(partitions, *key) if partitions else rows.repartition(*key)
    return rows.sortWithinPartitions(*key, "is_move", "moved_at", "move_id")


def _segment_starts(log: DataFrame, placements: DataFrame, chessmen: DataFrame, cuts: dict[int, list[int]]) -> dict[tuple[int, int], Pieces]:
    """The true position at the start of every segment but the first, of the boards in ``log``.

    All segments of a board are replayed side by side from a guess: the position after its
    first segment. Where a segment ends decides where the next one should have started, and
    only segments with a wrong start are replayed again. A wrong guess is soon forgotten, as
    each piece that moves stands on its new cell whatever came before, so a few passes do.
    """
    spark, boards = log.sparkSession, F.col("board_id").isin([*cuts])
    log = _in_segments(log, cuts)
    chessmen = chessmen.filter(boards)

    def ends(starts: dict[tuple[int, int], Pieces]) -> dict[tuple[int, int], Pieces]:
        pieces = [(*key, *piece) for key, position in starts.items() for piece in position]
        asked = spark.createDataFrame([*starts], "board_id bigint, segment int")
        rows = _ordered(
            log.join(F.broadcast(asked), ["board_id", "segment"], "left_semi"),
            spark.createDataFrame(pieces, "board_id bigint, segment int, cid int, x string, y string"), chessmen,
        )
        found: dict[tuple[int, int], set] = {key: set() for key in starts}
        for r in rows.mapInPandas(_ends_partition, "board_id bigint, segment int, cid int, x string, y string").collect():
            found[r.board_id, r.segment].add((r.cid, r.x, r.y))
        return {key: frozenset(position) for key, position in found.items()}

    stored: dict[int, set] = {board: set() for board in cuts}
    for r in placements.filter(boards).select("board_id", "cid", "x", "y").collect():
        stored[r.board_id].add((r.cid, r.x, r.y))
    reached = ends({(board, len(times)): frozenset(stored[board]) for board, times in cuts.items()})
    starts = {(board, n): reached[board, len(times)] for board, times in cuts.items() for n in range(len(times))}
    wrong = starts
    while wrong:
        reached |= ends(wrong)
        true = {(board, n): reached[board, n + 1] for board, n in starts}
        wrong = {key: position for key, position in true.items() if position != starts[key]}
        starts = true
    return starts


def _logs(moves: DataFrame, placements: DataFrame, chessmen: DataFrame, partitions: int | None = None) -> DataFrame:
    """The whole log in segments that can be replayed independently of each other."""
    parts, cuts = _long_logs(moves), {}
    if parts:
        # The long logs are taken out once, for their cuts and for every pass over their segments.
        long = cut_lineage(moves.filter(F.col("board_id").isin([*parts])).dropDuplicates(["move_id"]))
        cuts = _segment_cuts(long, parts)
    log = _in_segments(moves.dropDuplicates(["move_id"]), cuts)
    first = F.lit(0)
    for board, times in cuts.items():
        first = F.when(F.col("board_id") == board, len(times)).otherwise(first)
    starts = placements.select("board_id", first.alias("segment"), "cid", "x", "y")
    if cuts:
        later = [(*key, *piece) for key, pieces in _segment_starts(long, placements, chessmen, cuts).items() for piece in pieces]
        starts = starts.union(moves.sparkSession.createDataFrame(later, "board_id bigint, segment int, cid int, x string, y string"))
    return _ordered(log, starts, chessmen, partitions)


def replay_moves(moves: DataFrame, placements: DataFrame, chessmen: DataFrame, partitions: int | None = None) -> DataFrame:
    """Replay every board's log in ``(moved_at, move_id)`` order from the stored position.

    A move's effect depends on every earlier move of its board, so a board is a sequential
    scan that keeps just its position in memory. Boards with a large share of all moves are
    cut into segments that run side by side. Returns tagged rows: ``kind = 'outcome'`` per
    move and ``kind = 'final'`` per piece left at the end of a segment.
    """
    return _logs(moves, placements, chessmen, partitions).mapInPandas(_replay_partition, REPLAY_SCHEMA)


def positions_at(moves: DataFrame, placements: DataFrame, chessmen: DataFrame, at: datetime) -> DataFrame:
    """The position of every board after all moves up to and including ``at``.

    A move counts by its ``moved_at``, however late it is stored. Boards without a move by
    then keep their stored position and skip the replay.
    """
    past = moves.filter(F.col("moved_at") <= F.lit(at))
    moved = past.select("board_id").distinct()
    replayed = replay_moves(past, placements.join(moved, "board_id", "left_semi"), chessmen)
    still = placements.join(moved, "board_id", "left_anti").select("board_id", "cid", "x", "y")
    return final_positions(replayed).unionByName(still)


def pawn_threats_after_move(moves: DataFrame, placements: DataFrame, chessmen: DataFrame) -> DataFrame:
    """For each accepted pawn move, the opposing pieces on the pawn's forward diagonals.

    The board is seen right after the move, before the next one. Colours and cells count as
    in :func:`rosterlab.operators.grid.diagonal_targets`.
    """
    schema = "move_id bigint, board_id bigint, source_cid int, cid int, ftype string, x string, y string"
    return _logs(moves, placements, chessmen).mapInPandas(_threats_partition, schema)


def game_record(moves: DataFrame, placements: DataFrame, chessmen: DataFrame) -> DataFrame:
    """Each move carried out: the cell it started from, its capture, and whether chess allows it.

    Turns, check, castling, en passant and promotion do not matter.
    """
    schema = "move_id bigint, board_id bigint, cid int, from_x string, from_y string, x string, y string, captured_cid int, legal boolean"
    return _logs(moves, placements, chessmen).mapInPandas(_record_partition, schema)


def final_positions(replayed: DataFrame) -> DataFrame:
    return replayed.filter((F.col("kind") == "final") & (F.col("segment") == 0)).select("board_id", "cid", "x", "y")


def replay_outcomes(replayed: DataFrame) -> DataFrame:
    return replayed.filter(F.col("kind") == "outcome").select("move_id", "board_id", "cid", "status", "captured_cid")
