"""Band changes, salary rescaling, the salary floor and bonuses against DuckDB."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rosterlab.functions.money import div_trunc4, mul_round4
from rosterlab.operators import bonus, cascade
from rosterlab.plans import jobs as J
from tests.conftest import assert_same, data_dir, duck_for

CASES = [
    (J.band_history, cascade.BAND_HISTORY_SQL),
    (J.rescale_salaries, cascade.RESCALE_SALARIES_SQL),
    (J.raise_salary_floor, cascade.RAISE_SALARY_FLOOR_SQL),
    (J.floor_raise_cost, cascade.FLOOR_RAISE_COST_SQL),
    (J.floor_top_up_cost, cascade.FLOOR_TOP_UP_COST_SQL),
    (J.give_bonus, bonus.GIVE_BONUS_SQL),
    (J.quarterly_bonus_tiers, bonus.QUARTERLY_BONUS_TIERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck_for(base), sql)


def test_money_rounding(spark):
    df = spark.createDataFrame(
        [(Decimal("0.0999"), Decimal("0.0005")), (Decimal("12345.6789"), Decimal("3")), (Decimal("-7"), Decimal("3"))],
        "a decimal(19,4), b decimal(19,4)",
    )
    got = df.select(mul_round4(F.col("a"), F.col("b")).alias("m"), div_trunc4(F.col("a"), F.col("b")).alias("d")).collect()
    assert [r.m for r in got] == [Decimal("0.0000"), Decimal("37037.0367"), Decimal("-21.0000")]
    assert [r.d for r in got] == [Decimal("199.8000"), Decimal("4115.2263"), Decimal("-2.3333")]


def test_no_salary_below_floor(spark):
    got = J.raise_salary_floor(spark, data_dir("sf0.01"))
    assert got.filter(F.col("salary_after") < 10000).count() == 0
    assert got.filter(F.col("salary_before").isNull() != F.col("salary_after").isNull()).count() == 0


def test_quarterly_tiers(spark, tmp_path):
    """The forecast names the same rates as the bonus that is paid out."""
    got = {r.eid: r for r in J.quarterly_bonus_tiers(spark, data_dir("sf0.01")).collect()}
    paid = {r.eid: r.rate for r in J.post_quarterly_bonus(spark, data_dir("sf0.01"), out=str(tmp_path)).collect()}
    assert paid and {eid: got[eid].rate for eid in paid} == paid
    assert {r.tiers for r in got.values()} >= {"staff", "staff+chief"}
    assert all(r.rate == sum(bonus.QUARTERLY_RATES[t] for t in r.tiers.split("+")) for r in got.values())