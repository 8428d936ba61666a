"""Jobs that change tables: they publish new snapshots and return their outcome table.

Each job reads the current tables under ``base`` with their declared schemas,
runs the operator and writes every changed table under one new snapshot folder
(below ``out`` or the session's output folder), committing them together. The
returned DataFrame is read back from the snapshot, so it is what was written.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.functions.spreading import never_broadcast
from rosterlab.functions.text import rtrim_text_columns
from rosterlab.operators import audit as K
from rosterlab.operators import bands as B
from rosterlab.operators import bonus as Bo
from rosterlab.operators import cascade as X
from rosterlab.operators import cleaning as C
from rosterlab.operators import grid as G
from rosterlab.operators import moves as M
from rosterlab.operators import pay_review as Pr
from rosterlab.operators import payroll as P
from rosterlab.operators import request_queue as Qu
from rosterlab.operators import requests as Rq
from rosterlab.session import cut_lineage, output_root
from rosterlab.sources.schemas import WORKFORCE_TABLES
from rosterlab.sources.tables import SnapshotWriter, load_table, load_tables, read_snapshot

AS_OF = date(2026, 12, 15)
OPEN_YEAR = 2026


def _writer(spark: SparkSession, job: str, out: str | None) -> SnapshotWriter:
    return SnapshotWriter(spark, f"{(out or output_root(spark)).rstrip('/')}/{job}")


def _bands(spark: SparkSession, base: str) -> DataFrame:
    return B.position_bands(load_table(spark, base, "positions"), load_table(spark, base, "pay_categories"))


# Intake and cleaning ---------------------------------------------------------------


def staff_request_intake(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate queued requests; publish valid ones (one per req_id) and a quarantine."""
    w = _writer(spark, "staff_request_intake", out)
    checked = w.write("requests_checked", Rq.intake(load_table(spark, base, "staff_requests")))
    w.write("staff_requests_valid", checked.filter("valid").drop("valid", "reason"))
    w.write("staff_requests_quarantine", checked.filter(~F.col("valid")).drop("valid"))
    w.commit()
    return checked.select("req_id", "requested_at", "kind", "valid", "reason")


def moves_validation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Check move cells and pieces; publish valid moves once each and a quarantine."""
    w = _writer(spark, "moves_validation", out)
    checked = w.write(
        "moves_checked", G.moves_validation(load_table(spark, base, "moves"), load_table(spark, base, "chessmen"))
    )
    w.write("moves_valid", checked.filter("valid").drop("valid", "reason"))
    w.write("moves_quarantine", checked.filter(~F.col("valid")).drop("valid"))
    w.commit()
    return checked.select("move_id", "board_id", "cid", "valid", "reason")


def employee_dedup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Collapse repeated employee rows; publish one row per clean id and a quarantine."""
    employees = load_table(spark, base, "employees")
    w = _writer(spark, "employee_dedup", out)
    summary = w.write("employee_versions", C.employee_versions(employees))
    kept = summary.filter(F.col("status") == "KEPT").select("eid")
    w.write("employees", employees.join(kept, "eid", "left_semi").dropDuplicates(["eid"]))
    w.write("employees_quarantine", employees.join(kept, "eid", "left_anti"))
    w.commit()
    return summary


def paycheck_dedup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One pay row per (eid, day); publish them and quarantine keys with several versions."""
    paychecks = load_table(spark, base, "paychecks")
    w = _writer(spark, "paycheck_dedup", out)
    summary = w.write("paycheck_versions", P.paycheck_dedup(paychecks))
    w.write("paychecks", summary.select("eid", "pay_check_day", "salary", "bonus"))
    conflicts = summary.filter(F.col("n_versions") > 1).select("eid", "pay_check_day")
    w.write("paychecks_quarantine", paychecks.join(conflicts, ["eid", "pay_check_day"], "left_semi"))
    w.commit()
    return summary


def ingest_workforce(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read the six workforce tables with declared types, right-trim text, write typed copies.

    Each run writes a new snapshot, which replaces the earlier one as the current snapshot
    once it is complete. An empty table is reported too.
    """
    w = _writer(spark, "ingest_workforce", out)
    counts = []
    for name in WORKFORCE_TABLES:
        raw = load_table(spark, base, name)
        written = w.write(name, rtrim_text_columns(raw))
        rows = F.count(F.lit(1))
        counts.append(raw.agg(rows.alias("r")).select(F.lit(name).alias("table_name"), "r", F.lit(0).alias("w")))
        counts.append(written.agg(rows.alias("w")).select(F.lit(name).alias("table_name"), F.lit(0).alias("r"), "w"))
    w.commit()
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return union.groupBy("table_name").agg(
        F.sum("r").cast("bigint").alias("rows_read"), F.sum("w").cast("bigint").alias("rows_written")
    )


def workforce_audit(spark: SparkSession, base: str, as_of: date = AS_OF, out: str | None = None) -> DataFrame:
    """Run every data-quality rule and publish one violations table."""
    w = _writer(spark, "workforce_audit", out)
    found = w.write("violations", K.workforce_audit(load_tables(spark, base, WORKFORCE_TABLES), as_of))
    w.commit()
    return found


# Personnel requests -----------------------------------------------------------------


def _hires(spark: SparkSession, base: str) -> DataFrame:
    return Rq.requests_of(load_table(spark, base, "staff_requests"), "HIRE")


def admit_by_quota(spark: SparkSession, base: str) -> DataFrame:
    return Rq.admit_by_quota(
        _hires(spark, base), load_table(spark, base, "vacancies"), load_table(spark, base, "employees")
    ).select("req_id", "dep_id", "position_id", "status")


def admit_by_band(spark: SparkSession, base: str) -> DataFrame:
    return Rq.admit_by_band(_hires(spark, base), _bands(spark, base))


def hire_batch(spark: SparkSession, base: str, as_of: date = AS_OF, out: str | None = None) -> DataFrame:
    """Hire queued requests that pass the quota check and publish the new employees.

    The snapshot is a complete input for the next run. Accepted requests have left its
    queue, so a rerun on it hires nobody twice.
    """
    hires = _hires(spark, base)
    employees = load_table(spark, base, "employees")
    result = Rq.hire(
        hires,
        load_table(spark, base, "vacancies"),
        employees,
        load_table(spark, base, "departments"),
        _bands(spark, base),
        as_of,
    )
    w = _writer(spark, "hire_batch", out)
    outcomes = w.write("hire_outcomes", result.outcomes)
    w.write("employees", employees.unionByName(Rq.new_employee_rows(outcomes, hires, as_of)))
    hired = outcomes.filter(F.col("status") == "ACCEPTED").select("req_id")
    w.write("staff_requests", load_table(spark, base, "staff_requests").join(hired, "req_id", "left_anti"))
    for name in ("vacancies", "departments", "positions", "pay_categories"):
        w.write(name, load_table(spark, base, name))
    w.commit()
    return outcomes


def transfer_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply accepted transfers and publish the new employees table."""
    result = Rq.transfer(
        Rq.requests_of(load_table(spark, base, "staff_requests"), "TRANSFER"),
        load_table(spark, base, "employees"),
        load_table(spark, base, "vacancies"),
    )
    w = _writer(spark, "transfer_batch", out)
    outcomes = w.write("transfer_outcomes", result.outcomes)
    w.write("employees", result.employees)
    w.commit()
    return outcomes


def dismissal_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Remove dismissed staff and publish employees and departments together."""
    result = Rq.dismiss(
        Rq.requests_of(load_table(spark, base, "staff_requests"), "DISMISS"),
        load_table(spark, base, "employees"),
        load_table(spark, base, "departments"),
    )
    w = _writer(spark, "dismissal_batch", out)
    replaced = w.write("chief_replacements", result.replacements)
    w.write("employees", result.employees)
    w.write("departments", result.departments)
    w.commit()
    return replaced


def chief_succession(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply accepted successions and publish employees and departments together."""
    result = Rq.succeed_chief(
        Rq.requests_of(load_table(spark, base, "staff_requests"), "NEW_CHIEF"),
        load_table(spark, base, "employees"),
        load_table(spark, base, "departments"),
        load_table(spark, base, "pay_categories"),
    )
    w = _writer(spark, "chief_succession", out)
    outcomes = w.write("succession_outcomes", result.outcomes)
    w.write("employees", result.employees)
    w.write("departments", result.departments)
    w.commit()
    return outcomes


def fill_paychecks(
    spark: SparkSession, base: str, as_of: date = AS_OF, open_year: int = OPEN_YEAR, out: str | None = None
) -> DataFrame:
    """Create missing monthly pay rows and publish the extended pay table."""
    paychecks = load_table(spark, base, "paychecks")
    new_rows = Rq.fill_paychecks(
        Rq.requests_of(load_table(spark, base, "staff_requests"), "PAY_FILL"),
        load_table(spark, base, "employees"),
        paychecks,
        as_of,
        open_year,
    )
    w = _writer(spark, "fill_paychecks", out)
    added = w.write("added_paychecks", new_rows)
    w.write("paychecks", paychecks.unionByName(added))
    w.commit()
    return added


# Board moves ------------------------------------------------------------------------


def apply_move_batch(
    spark: SparkSession,
    base: str,
    start: datetime = datetime(2026, 12, 31, tzinfo=timezone.utc),
    end: datetime = datetime(2027, 1, 1, tzinfo=timezone.utc),
    out: str | None = None,
) -> DataFrame:
    """Apply one day's move requests and publish the new placements."""
    placements = load_table(spark, base, "placements")
    outcomes = M.judge_move_batch(
        load_table(spark, base, "moves"), placements, load_table(spark, base, "chessmen"), start, end
    )
    w = _writer(spark, "apply_move_batch", out)
    written = w.write("move_outcomes", outcomes)
    w.write("placements", M.placements_after(placements, written))
    w.commit()
    return written.drop("x", "y")


def replay_moves(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replay every board's log; publish the final placements and one outcome per move."""
    replayed = M.replay_moves(
        load_table(spark, base, "moves"), load_table(spark, base, "placements"), load_table(spark, base, "chessmen")
    )
    w = _writer(spark, "replay_moves", out)
    tagged = w.write("replay", replayed)
    final = w.write("placements", M.final_positions(tagged))
    w.write("move_outcomes", M.replay_outcomes(tagged))
    w.commit()
    return final


def board_snapshot_at(
    spark: SparkSession, base: str, at: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """Positions of every board as of ``at``."""
    return M.positions_at(
        load_table(spark, base, "moves"), load_table(spark, base, "placements"), load_table(spark, base, "chessmen"), at
    )


def pawn_threats_after_move(spark: SparkSession, base: str) -> DataFrame:
    return M.pawn_threats_after_move(
        load_table(spark, base, "moves"), load_table(spark, base, "placements"), load_table(spark, base, "chessmen")
    )


def game_record(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish every board's game record."""
    w = _writer(spark, "game_record", out)
    record = M.game_record(
        load_table(spark, base, "moves"), load_table(spark, base, "placements"), load_table(spark, base, "chessmen")
    )
    written = w.write("game_record", record)
    w.commit()
    return written


# Pay changes --------------------------------------------------------------------------

FLOOR = Decimal("10000")


def band_history(spark: SparkSession, base: str) -> DataFrame:
    return X.band_history(load_table(spark, base, "band_changes"), load_table(spark, base, "pay_categories"))


def rescale_salaries(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the logged band changes in order; publish final bands and rescaled employees."""
    changes, bands = load_table(spark, base, "band_changes"), load_table(spark, base, "pay_categories")
    employees = load_table(spark, base, "employees")
    rows = X.rescaled_rows(changes, bands, employees)
    w = _writer(spark, "rescale_salaries", out)
    w.write("pay_categories", X.band_history(changes, bands).drop("n_changes"))
    w.write("employees", _replace_salary(employees, rows))
    w.commit()
    return X.salary_report(rows)


def _replace_salary(employees: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col("salary_after").alias(c) if c == "salary" else F.col(c) for c in employees.columns])


def _floor(spark: SparkSession, base: str, floor: Decimal) -> X.FloorResult:
    return X.raise_salary_floor(load_table(spark, base, "employees"), load_table(spark, base, "pay_categories"), floor)


def raise_salary_floor(spark: SparkSession, base: str, floor: Decimal = FLOOR, out: str | None = None) -> DataFrame:
    """Lift bands and salaries to the floor; publish bands, employees and the cost together."""
    employees = load_table(spark, base, "employees")
    result = X.raise_salary_floor(employees, load_table(spark, base, "pay_categories"), floor)
    w = _writer(spark, "raise_salary_floor", out)
    w.write("pay_categories", result.bands)
    w.write("employees", _replace_salary(employees, result.rows))
    w.write("floor_cost", X.floor_raise_cost(result.rows, floor))
    w.commit()
    return X.salary_report(result.rows)


def floor_raise_cost(spark: SparkSession, base: str, floor: Decimal = FLOOR) -> DataFrame:
    return X.floor_raise_cost(_floor(spark, base, floor).rows, floor)


def floor_top_up_cost(spark: SparkSession, base: str, floor: Decimal = FLOOR) -> DataFrame:
    return X.floor_top_up_cost(_floor(spark, base, floor).rows, floor)


def give_bonus(
    spark: SparkSession,
    base: str,
    rate: Decimal = Decimal("0.05"),
    cat: str = "Specialist",
    as_of: date = AS_OF,
    out: str | None = None,
) -> DataFrame:
    """Add this month's bonus for a category; publish the new pay table."""
    changed, new_paychecks = Bo.give_bonus(
        load_table(spark, base, "paychecks"), load_table(spark, base, "employees"), _bands(spark, base), rate, cat, as_of
    )
    w = _writer(spark, "give_bonus", out)
    written = w.write("bonus_changes", changed)
    w.write("paychecks", new_paychecks)
    w.commit()
    return written


def post_quarterly_bonus(spark: SparkSession, base: str, as_of: date = AS_OF, out: str | None = None) -> DataFrame:
    """Pay the quarterly bonus into this month's pay rows; publish the new pay table."""
    changed, new_paychecks = Bo.post_quarterly_bonus(
        load_table(spark, base, "paychecks"),
        load_table(spark, base, "employees"),
        load_table(spark, base, "departments"),
        _bands(spark, base),
        as_of,
    )
    w = _writer(spark, "post_quarterly_bonus", out)
    written = w.write("bonus_changes", changed)
    w.write("paychecks", new_paychecks)
    w.commit()
    return written


def monthly_pay_run(
    spark: SparkSession,
    base: str,
    month: date = date(2027, 1, 1),
    as_of: date = AS_OF,
    earlier: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Pay ``month`` and what earlier months owe; publish the pay table and what is now settled.

    ``earlier`` names the snapshot of the run before. Its pay table and settlements then take
    the place of those under ``base``, so nothing is paid twice.
    """
    settled = read_snapshot(spark, earlier, "pay_settlements") if earlier else None
    paychecks = read_snapshot(spark, earlier, "paychecks") if earlier else load_table(spark, base, "paychecks")
    pay, settlements = Pr.monthly_pay_run(
        paychecks,
        load_table(spark, base, "employees"),
        _bands(spark, base),
        load_table(spark, base, "band_changes"),
        month,
        as_of,
        settled,
    )
    w = _writer(spark, "monthly_pay_run", out)
    written = w.write("pay_run", pay)
    w.write("pay_settlements", settlements if settled is None else settled.unionByName(settlements))
    new_rows = written.select("eid", F.col("month").alias("pay_check_day"), "salary")
    w.write("paychecks", paychecks.unionByName(new_rows, allowMissingColumns=True))
    w.commit()
    return written


def quarterly_bonus_tiers(spark: SparkSession, base: str, as_of: date = AS_OF) -> DataFrame:
    return Bo.quarterly_bonus_tiers(
        load_table(spark, base, "paychecks"),
        load_table(spark, base, "employees"),
        load_table(spark, base, "departments"),
        _bands(spark, base),
        as_of,
    )


# The whole queue ------------------------------------------------------------------------


def _management_pay(spark: SparkSession, base: str, band: str = "Management") -> Column:
    bands = load_table(spark, base, "pay_categories").filter(F.rtrim("cat_name") == band)
    return bands.agg(F.max("min_salary")).scalar()


def _last_issued_id(employees: DataFrame, paychecks: DataFrame) -> int:
    """The largest id ever seen, also of people who left and have only pay rows."""
    return employees.select("eid").union(paychecks.select("eid")).agg(F.coalesce(F.max("eid"), F.lit(0))).first()[0]


def _queue_history(spark: SparkSession, base: str, until: date | None = None) -> Qu.History:
    """The queue judged from the stored tables on, without requests from the day ``until`` on."""
    employees = load_table(spark, base, "employees")
    checked = Rq.intake(load_table(spark, base, "staff_requests"))
    if until is not None:
        checked = checked.filter(F.to_date("requested_at") < F.lit(until))
    last_id = _last_issued_id(employees, load_table(spark, base, "paychecks"))
    return Qu.judge_queue(checked, employees, load_table(spark, base, "departments"), load_table(spark, base, "vacancies"), last_id)


def apply_staff_requests_by_day(
    spark: SparkSession,
    base: str,
    through: date | None = None,
    earlier: str | None = None,
    out: str | None = None,
    management_band: str = "Management",
) -> DataFrame:
    """Apply the queued requests up to the day ``through`` (or all), one after another.

    Every request sees what all earlier ones changed. ``earlier`` names the snapshot of a
    finished run to continue from: requests that it has judged are not repeated, and new ids
    follow those it gave out. How days are grouped into runs makes no difference to the result.

    Publishes employees, departments, paychecks and the outcomes of all requests so far
    together. New ids follow the largest one ever seen in employees or pay rows, so nobody
    takes over the id and pay history of a person who left. Invalid requests change nothing
    and have their reason as status.
    """
    stored = lambda name: load_table(spark, base, name) if earlier is None else read_snapshot(spark, earlier, name)
    employees, departments, paychecks = map(stored, ("employees", "departments", "paychecks"))
    checked = Rq.intake(load_table(spark, base, "staff_requests")).withColumn("day", F.to_date("requested_at"))
    if through is not None:
        checked = checked.filter(F.col("day") <= F.lit(through))
    if earlier is None:
        last_id = _last_issued_id(employees, paychecks)
    else:
        checked = checked.join(never_broadcast(read_snapshot(spark, earlier, "request_outcomes").select("req_id")), "req_id", "left_anti")
        last_id = read_snapshot(spark, earlier, "issued_ids").first()[0]
    checked = cut_lineage(checked)
    history = Qu.judge_queue(checked, employees, departments, load_table(spark, base, "vacancies"), last_id)
    management_pay = _management_pay(spark, base, management_band)
    hired = cut_lineage(Qu.hired_rows(history, employees, _bands(spark, base)))
    w = _writer(spark, "apply_staff_requests", out)
    w.write("employees", Qu.employees_after(history, employees, hired, management_pay))
    w.write("departments", Qu.departments_after(history, departments))
    added = cut_lineage(Qu.filled_paychecks(history, employees, hired, paychecks, management_pay))
    w.write("paychecks", paychecks.unionByName(added.drop("seq")))
    w.write("issued_ids", hired.agg(F.greatest(F.max("eid"), F.lit(last_id).cast("bigint")).alias("last_id")))
    verdicts = Qu.verdicts(history).join(never_broadcast(added.groupBy("seq").agg(F.count("*").alias("n"))), "seq", "left")
    verdicts = verdicts.join(never_broadcast(history.queue.select("seq", "req_id")), "seq").drop("seq")
    outcomes = checked.join(never_broadcast(verdicts), "req_id", "left").select(
        "req_id", "day", "kind", F.coalesce("reason", "status").alias("status"), F.coalesce("new_eid", "eid").alias("eid"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pay_rows"),
    )
    if earlier is not None:
        outcomes = read_snapshot(spark, earlier, "request_outcomes").unionByName(outcomes)
    written = w.write("request_outcomes", outcomes)
    w.commit()
    return written


def apply_staff_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the whole request queue in order; returns the outcome of every request."""
    return apply_staff_requests_by_day(spark, base, out=out).select("req_id", "day", "kind", "status")


def staff_changes(
    spark: SparkSession, base: str, since: date = date(2026, 1, 1), until: date = date(2027, 1, 1)
) -> DataFrame:
    """Staff rows that requests from ``since`` to before ``until`` changed, as they were and as they became."""
    employees = load_table(spark, base, "employees")
    history, pay, bands = _queue_history(spark, base, until), _management_pay(spark, base), _bands(spark, base)
    at = lambda moment: Qu.employees_after(moment, employees, Qu.hired_rows(moment, employees, bands), pay)
    return Qu.changed_images(at(Qu.before_day(history, since)), at(history))


def open_seat_periods(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which each slot had fewer people than its quota, while requests were applied."""
    days = load_table(spark, base, "staff_requests").agg(F.min(F.to_date("requested_at")), F.max(F.to_date("requested_at"))).first()
    return Qu.open_seat_periods(
        _queue_history(spark, base), load_table(spark, base, "employees"), load_table(spark, base, "vacancies"), *days
    )
