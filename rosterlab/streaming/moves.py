"""Move feeds: daily volumes and board positions kept current as moves arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rosterlab.functions.spreading import never_broadcast
from rosterlab.operators import moves as M
from rosterlab.sources.tables import load_table
from rosterlab.streaming.common import (
    read_batches,
    run_until_caught_up,
    stored_batch,
    stored_batches,
    stream_dir,
    table_stream,
    write_batch,
)


#: What repeated rows of a move share.
_MOVE = ["move_id", "moved_at"]


def _last_batch(spark: SparkSession, path: str, before: int) -> Row | None:
    """The newest stored batch under id ``before``: its ``batch_id``, and the ``newest`` moved_at by then in microseconds."""
    progress = stored_batches(spark, path, "newest bigint")
    return progress and progress.filter(F.col("batch_id") < before).agg(F.max_by(F.struct("batch_id", "newest"), "batch_id")).first()[0]


def _newest(moves: DataFrame, before: int | None) -> int | None:
    """The newest moved_at of ``moves`` and of the batches before, in microseconds."""
    here = moves.agg(F.unix_micros(F.max("moved_at"))).first()[0]
    return max((t for t in (before, here) if t is not None), default=None)


def _settled(newest: int | None, lateness_hours: int) -> Column:
    """Whether a move is so old that no earlier one can still arrive.

    A copy carries the same moved_at. So what arrives settled was seen before or breaks the
    feed's promise, and a stream has to remember only the moves that aren't settled.
    """
    cutoff = F.timestamp_micros(F.lit(newest).cast("bigint")) - F.make_interval(hours=F.lit(lateness_hours))
    return F.coalesce(F.col("moved_at") < cutoff, F.lit(False))


def moves_per_board_day_stream(
    spark: SparkSession, base: str, out: str | None = None, lateness_hours: int = 6, max_files: int | None = None
) -> DataFrame:
    """Distinct moves per board and UTC day from the move feed.

    Each micro-batch counts its new distinct moves per (board, day) and writes
    the counts under its batch id; the current result sums the partial counts.
    """
    d = stream_dir(spark, "moves_per_board_day_stream", base, out)
    counts_path, recent_path, progress_path = (f"{d}/{k}" for k in ("counts", "recent", "progress"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        last = _last_batch(spark, progress_path, batch_id)
        newest = last and last.newest
        new = batch.filter(~_settled(newest, lateness_hours)).dropDuplicates(_MOVE)
        kept = batch.select(_MOVE)
        if last is not None:
            recent = read_batches(spark, recent_path, "move_id bigint, moved_at timestamp").filter(F.col("batch_id") == last.batch_id).select(_MOVE)
            same = [new[c].eqNullSafe(recent[c]) for c in _MOVE]
            new, kept = new.join(never_broadcast(recent), same, "left_anti"), kept.unionByName(recent)
        partial = new.groupBy("board_id", F.to_date("moved_at").alias("day")).agg(
            F.count(F.lit(1)).alias("n_moves")
        )
        write_batch(partial, counts_path, batch_id)
        newest = _newest(batch, newest)
        write_batch(kept.filter(~_settled(newest, lateness_hours)).distinct(), recent_path, batch_id)
        write_batch(spark.createDataFrame([(newest,)], "newest bigint"), progress_path, batch_id)

    query = (
        table_stream(spark, base, "moves", max_files)
        .select("board_id", *_MOVE)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{d}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    partials = read_batches(spark, counts_path, "board_id bigint, day date, n_moves bigint")
    return partials.groupBy("board_id", "day").agg(F.sum("n_moves").cast("bigint").alias("n_moves"))


_POSITIONS = "board_id bigint, cid int, x string, y string"
_PENDING = "move_id bigint, board_id bigint, cid int, x string, y string, moved_at timestamp"


def moves_stream(
    spark: SparkSession, base: str, out: str | None = None, lateness_hours: int = 6, max_files: int | None = None
) -> DataFrame:
    """Keep board positions current from the move feed; returns the final positions.

    Moves are held back until no earlier move can still arrive (``moved_at``
    older than the newest seen minus the lateness), then applied per board in
    ``(moved_at, move_id)`` order by the log replay. After every micro-batch the
    positions, the held-back moves and the outcomes are written under the
    batch id, and each batch starts from the previous batch's tables, so a
    replayed batch recomputes the same result. When the feed is caught up the
    held-back moves are applied too; their outcomes and the positions after them are
    written as provisional ones (``held_outcomes``, ``current``) under the last batch id,
    since an earlier move can still change them.
    """
    d = stream_dir(spark, "moves_stream", base, out)
    chessmen = load_table(spark, base, "chessmen")
    placements = load_table(spark, base, "placements").select("board_id", "cid", "x", "y")
    paths = {k: f"{d}/{k}" for k in ("positions", "pending", "arrived", "boards", "outcomes", "progress", "replay", "held_replay", "held_outcomes", "current")}

    def state_before(batch_id: int) -> tuple[DataFrame, DataFrame, int | None, int | None]:
        """Positions, held-back moves, the newest time (microseconds) and id of the batch before."""
        last = _last_batch(spark, paths["progress"], batch_id)
        if last is None:
            return placements, spark.createDataFrame([], _PENDING), None, None
        pos = read_batches(spark, paths["positions"], _POSITIONS).filter(F.col("batch_id") == last.batch_id).drop("batch_id")
        pend = read_batches(spark, paths["pending"], _PENDING).filter(F.col("batch_id") == last.batch_id).drop("batch_id")
        return pos, pend, last.newest, last.batch_id

    def publish(batch: DataFrame, batch_id: int) -> None:
        positions, pending, newest, _ = state_before(batch_id)
        arrived = stored_batch(batch.select("move_id", "board_id", "cid", "x", "y", "moved_at"), paths["arrived"], batch_id)
        waiting = pending.unionByName(arrived.filter(~_settled(newest, lateness_hours)))
        # One pass over the moves finds the newest one and, from their earliest, the boards with due moves.
        earliest = waiting.groupBy("board_id").agg(F.min("moved_at").alias("moved_at"), F.max("moved_at").alias("latest"))
        boards = stored_batch(earliest, paths["boards"], batch_id)
        newest = _newest(boards.select(F.col("latest").alias("moved_at")), newest)
        is_due = _settled(newest, lateness_hours)
        due, held = waiting.filter(is_due), waiting.filter(~is_due).dropDuplicates(_MOVE)
        # Only boards with due moves go through the replay; the rest carry over.
        touched = never_broadcast(boards.filter(is_due).select("board_id"))
        replayed = M.replay_moves(due, positions.join(touched, "board_id", "left_semi"), chessmen)
        # The replay runs once; outcomes and positions are read from its output.
        replayed = stored_batch(replayed, paths["replay"], batch_id)
        write_batch(M.replay_outcomes(replayed), paths["outcomes"], batch_id)
        carried = positions.join(touched, "board_id", "left_anti")
        write_batch(M.final_positions(replayed).unionByName(carried), paths["positions"], batch_id)
        write_batch(held, paths["pending"], batch_id)
        write_batch(spark.createDataFrame([(newest,)], "newest bigint"), paths["progress"], batch_id)

    query = (
        table_stream(spark, base, "moves", max_files)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{d}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    positions, pending, _, last = state_before(1 << 62)
    if last is None:
        return placements
    replayed = stored_batch(M.replay_moves(pending, positions, chessmen), paths["held_replay"], last)
    write_batch(M.replay_outcomes(replayed), paths["held_outcomes"], last)
    return stored_batch(M.final_positions(replayed), paths["current"], last)
