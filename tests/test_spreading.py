"""Tables that are tiny as files but have many rows stay off the driver and spread over tasks."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rosterlab.operators import approx, grid, moves, payroll

BOARDS = 2000


@pytest.fixture(scope="module")
def boards(spark, scratch_dir):
    """Stored placements, chessmen and moves of many boards with the same pieces."""
    men = spark.range(BOARDS * 32).select(
        (F.col("id") / 32).cast("bigint").alias("board_id"), (F.col("id") % 32).cast("int").alias("cid")
    )
    first = F.col("cid") < 16
    tables = {
        "chessmen": men.select("*", F.when(first, "white").otherwise("black").alias("fcolor"), F.lit("pawn").alias("ftype")),
        "placements": men.select(
            "*", F.char(97 + F.pmod(F.xxhash64("board_id", "cid"), F.lit(8))).alias("x"), F.char(49 + F.pmod(F.hash("board_id", "cid"), F.lit(8))).alias("y")
        ),
        "moves": men.select(
            (F.col("board_id") * 32 + F.col("cid")).alias("move_id"), "*", F.lit("a").alias("x"), F.lit("1").alias("y"),
            F.timestamp_seconds(F.xxhash64("board_id", "cid") % 1_000_000).alias("moved_at"),
        ),
    }
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(f"{scratch_dir}/boards/{name}.parquet")
    return {name: spark.read.parquet(f"{scratch_dir}/boards/{name}.parquet") for name in tables}


JOINS = {
    "attacked_pieces": lambda t: grid.attacked_pieces(t["placements"], t["chessmen"]),
    "diagonal_targets": lambda t: grid.diagonal_targets(t["placements"], t["chessmen"]),
    "pawn_targets": lambda t: grid.diagonal_targets(t["placements"], t["chessmen"], "pawn"),
    "moves_validation": lambda t: grid.moves_validation(t["moves"], t["chessmen"]),
    "piece_activity": lambda t: grid.piece_activity(t["moves"], t["chessmen"]),
    "replay_moves": lambda t: moves.replay_moves(t["moves"], t["placements"], t["chessmen"]),
    "pawn_threats_after_move": lambda t: moves.pawn_threats_after_move(t["moves"], t["placements"], t["chessmen"]),
    "board_snapshot_at": lambda t: moves.positions_at(t["moves"], t["placements"], t["chessmen"], datetime(2030, 1, 1)),
    "game_record": lambda t: moves.game_record(t["moves"], t["placements"], t["chessmen"]),
}


def _plan(df_of, spark, broadcast_up_to: str) -> str:
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to, "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return df_of()._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("name", JOINS)
def test_pieces_are_not_broadcast(spark, boards, name):
    plan = _plan(lambda: JOINS[name](boards), spark, "60k")
    assert "Join" in plan and "BroadcastExchange" not in plan


def _pay(spark):
    return spark.createDataFrame([], "eid bigint, pay_check_day date, salary decimal(19,4), bonus decimal(19,4)")


GROUPINGS = {
    "moves_per_board_day": lambda spark, t: grid.moves_per_board_day(t["moves"]),
    "payroll_by_month": lambda spark, t: payroll.payroll_by_month(_pay(spark)),
    "department_payroll_month": lambda spark, t: payroll.department_payroll_month(
        _pay(spark), spark.createDataFrame([], "eid bigint, dep_id bigint")
    ),
}


@pytest.mark.parametrize("name", GROUPINGS)
def test_rows_are_dealt_before_they_are_grouped(spark, boards, name):
    plan = _plan(lambda: GROUPINGS[name](spark, boards), spark, "-1")
    rows = next(part for part in plan.split("Exchange")[1:] if "Aggregate" not in part)
    assert "REPARTITION_BY_NUM" in rows


def test_moves_are_not_sorted_to_find_heavy_boards(spark, boards):
    assert "SortMergeJoin" not in _plan(lambda: approx.heavy_boards(boards["moves"]), spark, "-1")
