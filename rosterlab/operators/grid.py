"""Board-game tables: many boards in one table, one row per piece or move.

``placements`` holds the cell of each live piece, ``chessmen`` its colour and
type, ``moves`` the requested moves. One board may receive a large share of all
moves, so move-level aggregations pre-aggregate per ``(board_id, cid)`` (at most
32 pieces per board) before any join, and distinct counts use Spark's two-level
distinct aggregation, which partitions on the counted value as well as the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.spreading import never_broadcast, spread
from rosterlab.functions.text import rtrim

FILES = "abcdefgh"  # board files, lower case
RANKS = "12345678"  # board ranks


def pieces(placements: DataFrame, chessmen: DataFrame) -> DataFrame:
    """Live pieces with colour and type (trailing blanks removed, case kept).

    ``(board_id, cid)`` identifies one chessmen row, so this is a plain key join.
    """
    men = chessmen.select(
        "board_id", "cid", rtrim("fcolor").alias("fcolor"), rtrim("ftype").alias("ftype")
    )
    return placements.join(never_broadcast(men), ["board_id", "cid"], "inner")


def diagonal_targets(placements: DataFrame, chessmen: DataFrame, source_type: str | None = None) -> DataFrame:
    """Opposing pieces on each piece's two forward diagonal cells.

    Forward is +1 rank for 'white' and -1 for 'black'. The two candidate cells
    of every source become rows, so the match is an equi-join on
    ``(board_id, file code, rank code)`` rather than a theta join.
    """
    p = pieces(placements, chessmen).withColumns({"_xc": F.ascii("x"), "_yc": F.ascii("y")})
    d = F.when(F.col("fcolor") == "white", 1).when(F.col("fcolor") == "black", -1)
    src = p.filter(d.isNotNull())
    if source_type is not None:
        src = src.filter(F.col("ftype") == F.rtrim(F.lit(source_type)))
    src = src.select(
        "board_id",
        F.col("cid").alias("source_cid"),
        F.col("fcolor").alias("_scolor"),
        F.explode(F.array(F.col("_xc") - 1, F.col("_xc") + 1)).alias("_xc"),
        (F.col("_yc") + d).alias("_yc"),
    )
    tgt = p.filter(F.col("fcolor").isNotNull())
    return (
        src.join(tgt, ["board_id", "_xc", "_yc"])
        .filter(F.col("fcolor") != F.col("_scolor"))
        .select("board_id", "source_cid", "cid", "fcolor", "ftype", "x", "y")
    )


_PIECES_SQL = """
SELECT pl.board_id, pl.cid, pl.x, pl.y, rtrim(c.fcolor) AS fcolor, rtrim(c.ftype) AS ftype
FROM placements pl JOIN (SELECT DISTINCT ON (board_id, cid) * FROM chessmen) c
  ON pl.board_id = c.board_id AND pl.cid = c.cid
"""

DIAGONAL_TARGETS_SQL = f"""
WITH p AS ({_PIECES_SQL})
SELECT s.board_id, s.cid AS source_cid, t.cid, t.fcolor, t.ftype, t.x, t.y
FROM p s JOIN p t ON s.board_id = t.board_id
WHERE s.fcolor IN ('white', 'black') AND t.fcolor IS NOT NULL AND t.fcolor <> s.fcolor
  AND abs(ascii(t.x) - ascii(s.x)) = 1
  AND ascii(t.y) = ascii(s.y) + CASE WHEN s.fcolor = 'white' THEN 1 ELSE -1 END
"""

PAWN_TARGETS_SQL = f"""
WITH p AS ({_PIECES_SQL})
SELECT s.board_id, s.cid AS source_cid, t.cid, t.fcolor, t.ftype, t.x, t.y
FROM p s JOIN p t ON s.board_id = t.board_id
WHERE s.fcolor IN ('white', 'black') AND s.ftype = 'pawn' AND t.fcolor IS NOT NULL AND t.fcolor <> s.fcolor
  AND abs(ascii(t.x) - ascii(s.x)) = 1
  AND ascii(t.y) = ascii(s.y) + CASE WHEN s.fcolor = 'white' THEN 1 ELSE -1 END
"""


def board_collisions(placements: DataFrame) -> DataFrame:
    """Cells holding more than one piece, with the pieces' ids in ascending order."""
    return (
        placements.groupBy("board_id", "x", "y")
        .agg(F.count(F.lit(1)).alias("n_pieces"), F.array_sort(F.collect_list("cid")).alias("cids"))
        .filter(F.col("n_pieces") > 1)
    )


BOARD_COLLISIONS_SQL = """
SELECT board_id, x, y, count(*) AS n_pieces, list(cid ORDER BY cid) AS cids
FROM placements GROUP BY ALL HAVING count(*) > 1
"""


def moves_per_board_day(moves: DataFrame) -> DataFrame:
    """Distinct moves per board and UTC day."""
    days = moves.select("board_id", F.to_date("moved_at").alias("day"), "move_id")
    return spread(days, "board_id", "day").groupBy("board_id", "day").agg(
        F.count_distinct("move_id").alias("n_moves")
    )


MOVES_PER_BOARD_DAY_SQL = """
SELECT board_id, (moved_at AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT move_id) AS n_moves
FROM moves GROUP BY ALL
"""


def piece_activity(moves: DataFrame, chessmen: DataFrame) -> DataFrame:
    """Distinct moves and boards per piece colour (trimmed, lower case) and type.

    Moves are first counted per ``(board_id, cid)``; only those counts meet the
    pieces table, so the join never sees the move rows themselves.
    """
    per_piece = moves.groupBy("board_id", "cid").agg(F.count_distinct("move_id").alias("_n"))
    men = chessmen.select(
        "board_id", "cid", F.lower(F.trim("fcolor")).alias("colour"), F.trim("ftype").alias("ftype")
    )
    return (
        per_piece.join(never_broadcast(men), ["board_id", "cid"], "left")
        .groupBy("colour", "ftype")
        .agg(F.sum("_n").cast("bigint").alias("n_moves"), F.count_distinct("board_id").alias("n_boards"))
    )


PIECE_ACTIVITY_SQL = """
WITH m AS (SELECT DISTINCT move_id, board_id, cid FROM moves),
c AS (SELECT DISTINCT ON (board_id, cid) board_id, cid, lower(trim(fcolor)) AS colour, trim(ftype) AS ftype FROM chessmen)
SELECT c.colour, c.ftype, count(DISTINCT m.move_id) AS n_moves, count(DISTINCT m.board_id) AS n_boards
FROM m LEFT JOIN c ON m.board_id = c.board_id AND m.cid = c.cid GROUP BY ALL
"""


def last_cell_per_piece(moves: DataFrame) -> DataFrame:
    """Each moved piece's latest requested cell (largest moved_at, then move_id)."""
    latest = F.max(F.struct("moved_at", "move_id", "x", "y")).alias("m")
    return (
        moves.groupBy("board_id", "cid")
        .agg(latest, F.count_distinct("move_id").alias("n_moves"))
        .select("board_id", "cid", "m.x", "m.y", "m.moved_at", "n_moves")
    )


LAST_CELL_PER_PIECE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY board_id, cid ORDER BY moved_at DESC, move_id DESC) AS rn,
                  count(DISTINCT move_id) OVER (PARTITION BY board_id, cid) AS n_moves FROM moves)
SELECT board_id, cid, x, y, moved_at, n_moves FROM r WHERE rn = 1
"""


def valid_cell(x, y):
    """True when the cell is a lower-case file 'a'-'h' and a rank '1'-'8'."""
    return F.coalesce(x.isin(*FILES) & y.isin(*RANKS), F.lit(False))


def moves_validation(moves: DataFrame, chessmen: DataFrame) -> DataFrame:
    """Every distinct move with BAD_CELL, UNKNOWN_PIECE or no reason (valid)."""
    known = chessmen.select("board_id", "cid").distinct().withColumn("_known", F.lit(True))
    reason = F.when(~valid_cell(F.col("x"), F.col("y")), "BAD_CELL").when(F.col("_known").isNull(), "UNKNOWN_PIECE")
    return (
        moves.dropDuplicates(["move_id"])
        .join(never_broadcast(known), ["board_id", "cid"], "left")
        .select("move_id", "board_id", "cid", "x", "y", "moved_at", reason.alias("reason"))
        .withColumn("valid", F.col("reason").isNull())
    )


MOVES_VALIDATION_SQL = f"""
WITH m AS (SELECT DISTINCT ON (move_id) * FROM moves), r AS (
SELECT move_id, board_id, cid,
  CASE WHEN coalesce(x IN ({', '.join(repr(c) for c in FILES)}) AND y IN ({', '.join(repr(c) for c in RANKS)}), false) = false THEN 'BAD_CELL'
       WHEN NOT EXISTS (SELECT 1 FROM chessmen c WHERE c.board_id = m.board_id AND c.cid = m.cid) THEN 'UNKNOWN_PIECE' END AS reason
FROM m)
SELECT move_id, board_id, cid, reason IS NULL AS valid, reason FROM r
"""


# Offsets (file, rank) of the cells that a piece covers whatever stands between.
DIAGONAL_STEPS = [(-1, -1), (-1, 1), (1, -1), (1, 1)]
STRAIGHT_STEPS = [(-1, 0), (0, -1), (0, 1), (1, 0)]
STEPS = {
    ("pawn", "white"): [(-1, 1), (1, 1)],
    ("pawn", "black"): [(-1, -1), (1, -1)],
    ("knight", None): [(-2, -1), (-2, 1), (-1, -2), (-1, 2), (1, -2), (1, 2), (2, -1), (2, 1)],
    ("king", None): DIAGONAL_STEPS + STRAIGHT_STEPS,
}
STRAIGHT_TYPES = ("rook", "queen")
DIAGONAL_TYPES = ("bishop", "queen")


def _covered_by_steps(men: DataFrame) -> DataFrame:
    """Cells that pawns, knights and kings cover, one row per piece and cell."""
    offsets = F.lit(None).cast("array<struct<x:int,y:int>>")
    for (ftype, colour), cells in STEPS.items():
        moves_so = F.col("ftype") == ftype
        if colour is not None:
            moves_so &= F.col("fcolor") == colour
        listed = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in cells])
        offsets = F.when(moves_so, listed).otherwise(offsets)
    return men.select("board_id", "fcolor", "_xc", "_yc", F.explode(offsets).alias("d")).select(
        "board_id", "fcolor", (F.col("_xc") + F.col("d.x")).alias("_xc"), (F.col("_yc") + F.col("d.y")).alias("_yc")
    )


def _covered_by_lines(men: DataFrame) -> DataFrame:
    """Cells that rooks, bishops and queens cover and that hold a piece.

    Each piece stands on four lines of its board. The nearest occupied cells before and after
    it on a line are the only occupied ones it reaches there.
    """

    def line(kind: str, number, at, types):
        return F.struct(F.lit(kind).alias("kind"), number.alias("number"), at.alias("at"), F.col("ftype").isin(*types).alias("reaches"))

    x, y = F.col("_xc"), F.col("_yc")
    lines = F.array(
        line("file", x, y, STRAIGHT_TYPES),
        line("rank", y, x, STRAIGHT_TYPES),
        line("rising", x - y, x, DIAGONAL_TYPES),
        line("falling", x + y, x, DIAGONAL_TYPES),
    )
    on_line = Window.partitionBy("board_id", "line.kind", "line.number").orderBy("line.at")
    cell = F.struct("_xc", "_yc")
    seen = F.array(
        F.last(cell).over(on_line.rangeBetween(Window.unboundedPreceding, -1)),
        F.first(cell).over(on_line.rangeBetween(1, Window.unboundedFollowing)),
    )
    return (
        men.withColumn("line", F.explode(lines))
        .select("board_id", "fcolor", "line.reaches", seen.alias("seen"))
        .filter("reaches")
        .select("board_id", "fcolor", F.explode("seen").alias("cell"))
        .filter("cell is not null")
        .select("board_id", "fcolor", "cell._xc", "cell._yc")
    )


def attacked_pieces(placements: DataFrame, chessmen: DataFrame) -> DataFrame:
    """Pieces that another colour could take next, with the number of attackers and defenders.

    Pieces without a type on record or off the board count for nothing. A piece without a
    colour blocks lines but takes no side. Pieces that share a cell are counted one by one.
    """
    men = pieces(placements, chessmen).filter(valid_cell(F.col("x"), F.col("y")))
    men = men.select("board_id", "cid", "fcolor", "ftype", F.ascii("x").alias("_xc"), F.ascii("y").alias("_yc"))
    men = men.repartition("board_id")  # both kinds of cover then start from one exchange
    cell = ["board_id", "_xc", "_yc"]
    cover = (
        _covered_by_steps(men)
        .unionByName(_covered_by_lines(men))
        .filter("fcolor is not null")
        .groupBy(*cell, F.col("fcolor").alias("_by"))
        .agg(F.count("*").alias("_n"))
    )
    count = lambda side: F.coalesce(F.sum(F.when(side, F.col("_n"))), F.lit(0)).cast("int")
    return (
        men.filter("fcolor is not null")
        .join(cover, cell)
        .groupBy("board_id", "cid", "ftype")
        .agg(
            count(F.col("_by") != F.col("fcolor")).alias("n_attackers"),
            count(F.col("_by") == F.col("fcolor")).alias("n_defenders"),
        )
        .filter("n_attackers > 0")
    )


ATTACKED_PIECES_SQL = f"""
WITH p AS (SELECT *, ascii(x) AS i, ascii(y) AS j FROM ({_PIECES_SQL})
           WHERE x IN ('a','b','c','d','e','f','g','h') AND y IN ('1','2','3','4','5','6','7','8')),
pairs AS (SELECT s.board_id, s.fcolor AS side, s.ftype AS kind, s.i, s.j, t.cid, t.ftype, t.fcolor, t.i AS ti, t.j AS tj,
                 abs(t.i - s.i) AS dx, abs(t.j - s.j) AS dy, t.j - s.j AS up
          FROM p s JOIN p t ON s.board_id = t.board_id AND (s.i, s.j) <> (t.i, t.j)
          WHERE s.fcolor IS NOT NULL AND t.fcolor IS NOT NULL),
hits AS (SELECT * FROM pairs q WHERE
  (kind = 'pawn' AND dx = 1 AND up = CASE side WHEN 'white' THEN 1 WHEN 'black' THEN -1 END)
  OR (kind = 'knight' AND dx * dy = 2) OR (kind = 'king' AND greatest(dx, dy) = 1)
  OR (((kind IN ('rook', 'queen') AND dx * dy = 0) OR (kind IN ('bishop', 'queen') AND dx = dy))
      AND NOT EXISTS (SELECT 1 FROM p b WHERE b.board_id = q.board_id
        AND greatest(abs(b.i - q.i), abs(b.j - q.j)) BETWEEN 1 AND greatest(dx, dy) - 1
        AND (b.i - q.i) * greatest(dx, dy) = (q.ti - q.i) * greatest(abs(b.i - q.i), abs(b.j - q.j))
        AND (b.j - q.j) * greatest(dx, dy) = (q.tj - q.j) * greatest(abs(b.i - q.i), abs(b.j - q.j)))))
SELECT board_id, cid, ftype, count(*) FILTER (WHERE side <> fcolor) AS n_attackers, count(*) FILTER (WHERE side = fcolor) AS n_defenders
FROM hits GROUP BY ALL HAVING count(*) FILTER (WHERE side <> fcolor) > 0
"""
