"""Queued personnel requests: intake, admission and the batch changes they make.

Requests arrive in ``staff_requests``; a ``kind`` names what is asked (HIRE,
TRANSFER, DISMISS, NEW_CHIEF, PAY_FILL). A repeated ``req_id`` is a copy of the
same request and counts once. Each operator judges every request of its kind in
one job and returns an outcome per request with a ``status``; rejected requests
change nothing. Operators that change tables return the new tables too, all
derived from the same input snapshot.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.ranking import ranked_in_time_order
from rosterlab.functions.text import request_kind
from rosterlab.operators.bands import POSITION_BANDS_SQL
from rosterlab.operators.staffing import slot_headcount
from rosterlab.sources.schemas import SCHEMAS

# Fields each kind of request needs.
REQUIRED_FIELDS = {
    "HIRE": ("first_name", "last_name", "position_id", "dep_id"),
    "TRANSFER": ("eid", "position_id", "dep_id"),
    "DISMISS": ("eid",),
    "NEW_CHIEF": ("dep_id", "new_chief_id"),
    "PAY_FILL": ("eid", "pay_year"),
}


def requests_of(staff_requests: DataFrame, kind: str) -> DataFrame:
    """Requests of one kind (after trimming and upper-casing), one row per req_id."""
    return staff_requests.filter(request_kind("kind") == kind).dropDuplicates(["req_id"])


def _kind_sql(kind: str) -> str:
    return f"(SELECT DISTINCT ON (req_id) * FROM staff_requests WHERE upper(trim(kind)) = '{kind}')"


def intake(staff_requests: DataFrame) -> DataFrame:
    """Every distinct request with its normalised kind and a validation reason.

    ``reason`` is UNKNOWN_KIND, MISSING_FIELD (a field its kind needs is NULL) or
    NULL; ``valid`` is true when there is no reason. All other columns are kept.
    """
    k = request_kind("kind")
    reason = F.when(~k.isin(*REQUIRED_FIELDS), "UNKNOWN_KIND")
    for kind, fields in REQUIRED_FIELDS.items():
        gap = F.lit(False)
        for f in fields:
            gap = gap | F.col(f).isNull()
        reason = reason.when((k == kind) & gap, "MISSING_FIELD")
    return (
        staff_requests.dropDuplicates(["req_id"])
        .withColumn("kind", k)
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
    )


def _intake_sql() -> str:
    cases = " ".join(
        f"WHEN k = '{kind}' AND ({' OR '.join(f + ' IS NULL' for f in fields)}) THEN 'MISSING_FIELD'"
        for kind, fields in REQUIRED_FIELDS.items()
    )
    kinds = ", ".join(f"'{k}'" for k in REQUIRED_FIELDS)
    return f"""
WITH r AS (SELECT *, upper(trim(kind)) AS k FROM (SELECT DISTINCT ON (req_id) * FROM staff_requests)),
v AS (SELECT req_id, requested_at, k AS kind,
             CASE WHEN k NOT IN ({kinds}) THEN 'UNKNOWN_KIND' {cases} END AS reason FROM r)
SELECT req_id, requested_at, kind, reason IS NULL AS valid, reason FROM v
"""


STAFF_REQUEST_INTAKE_SQL = _intake_sql()


# Admission ----------------------------------------------------------------------


def slot_quota(vacancies: DataFrame) -> DataFrame:
    """Largest quantity of every slot; a slot listed twice counts once."""
    return vacancies.groupBy("dep_id", "position_id").agg(F.max("quantity").alias("_quota"))


def admit_by_quota(
    hires: DataFrame, vacancies: DataFrame, employees: DataFrame, judged_before: DataFrame | None = None
) -> DataFrame:
    """Judge hire requests against their slot's quota in (requested_at, req_id) order.

    NO_SUCH_SLOT for a missing department, position or slot. Otherwise the r-th
    request of a slot with headcount H and quota Q is ACCEPTED when
    ``H + r <= max(Q, 1)`` (an empty slot admits one hire even at quota 0),
    else NO_VACANCY. The rank r comes from the bucketed time-order numbering,
    so a slot receiving a large share of all requests is not one task.
    ``judged_before`` (dep_id, position_id, n_judged) counts requests of each slot
    judged earlier, e.g. in earlier micro-batches; ranks continue after them.
    """
    slots = slot_quota(vacancies).join(slot_headcount(employees), ["dep_id", "position_id"], "left")
    if judged_before is not None:
        slots = slots.join(judged_before, ["dep_id", "position_id"], "left").withColumn(
            "headcount", F.coalesce(F.col("headcount"), F.lit(0)) + F.coalesce(F.col("n_judged"), F.lit(0))
        ).drop("n_judged")
    keyed = hires.filter(F.col("dep_id").isNotNull() & F.col("position_id").isNotNull())
    ranked = ranked_in_time_order(keyed, ["dep_id", "position_id"], "requested_at", "req_id", "_rank")
    judged = ranked.join(slots, ["dep_id", "position_id"], "left").withColumn(
        "status",
        F.when(F.col("_quota").isNull(), "NO_SUCH_SLOT")
        .when(
            F.coalesce(F.col("headcount"), F.lit(0)) + F.col("_rank") <= F.greatest(F.col("_quota"), F.lit(1)),
            "ACCEPTED",
        )
        .otherwise("NO_VACANCY"),
    )
    unkeyed = hires.filter(F.col("dep_id").isNull() | F.col("position_id").isNull()).withColumn(
        "status", F.lit("NO_SUCH_SLOT")
    )
    cols = [f.name for f in SCHEMAS["staff_requests"].fields] + ["status"]
    return judged.select(*cols).unionByName(unkeyed.select(*cols))


ADMIT_BY_QUOTA_SQL = f"""
WITH h AS {_kind_sql('HIRE')},
q AS (SELECT dep_id, position_id, max(quantity) AS quota FROM vacancies GROUP BY ALL),
hc AS (SELECT dep_id, position_id, count(DISTINCT eid) AS headcount FROM employees WHERE dep_id IS NOT NULL GROUP BY ALL),
r AS (SELECT h.*, row_number() OVER (PARTITION BY h.dep_id, h.position_id ORDER BY h.requested_at, h.req_id) AS rk FROM h)
SELECT r.req_id, r.dep_id, r.position_id,
  CASE WHEN r.dep_id IS NULL OR r.position_id IS NULL OR q.quota IS NULL THEN 'NO_SUCH_SLOT'
       WHEN coalesce(hc.headcount, 0) + r.rk <= greatest(q.quota, 1) THEN 'ACCEPTED' ELSE 'NO_VACANCY' END AS status
FROM r LEFT JOIN q ON r.dep_id = q.dep_id AND r.position_id = q.position_id
LEFT JOIN hc ON r.dep_id = hc.dep_id AND r.position_id = hc.position_id
"""


def admit_by_band(hires: DataFrame, bands: DataFrame) -> DataFrame:
    """ACCEPTED when the offered salary lies in the position's band, else OUT_OF_BAND."""
    b = bands.select("position_id", "min_salary", "max_salary")
    inside = F.col("offered_salary").isNotNull() & F.col("offered_salary").between(
        F.col("min_salary"), F.col("max_salary")
    )
    return hires.join(b, "position_id", "left").select(
        "req_id", "position_id", "offered_salary", F.when(inside, "ACCEPTED").otherwise("OUT_OF_BAND").alias("status")
    )


ADMIT_BY_BAND_SQL = f"""
WITH h AS {_kind_sql('HIRE')}, pb AS ({POSITION_BANDS_SQL})
SELECT h.req_id, h.position_id, h.offered_salary,
  CASE WHEN h.offered_salary IS NOT NULL AND h.offered_salary BETWEEN pb.min_salary AND pb.max_salary
       THEN 'ACCEPTED' ELSE 'OUT_OF_BAND' END AS status
FROM h LEFT JOIN pb ON h.position_id = pb.position_id
"""


# Hiring -------------------------------------------------------------------------


class HireResult(NamedTuple):
    outcomes: DataFrame
    employees: DataFrame


def hire(
    hires: DataFrame,
    vacancies: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    bands: DataFrame,
    as_of: date,
    hired_on: Column | None = None,
    last_id: int | None = None,
) -> HireResult:
    """Hire every request that passes the quota check.

    Accepted requests, in (requested_at, req_id) order, get ids M+1, M+2, ...
    after the largest stored id M (a scalar subquery, no join); salary is the
    band minimum of the position, chief the department's chief, whose trimmed
    last name is reported (the smallest if the chief's rows disagree). ``last_id``
    replaces M where people with larger ids have left, so that no id is given twice.
    """
    judged = admit_by_quota(hires, vacancies, employees)
    accepted = ranked_in_time_order(
        judged.filter(F.col("status") == "ACCEPTED"), [], "requested_at", "req_id", "_seq"
    )
    top = F.lit(last_id) if last_id is not None else employees.agg(F.coalesce(F.max("eid"), F.lit(0))).scalar()
    chief_ids = departments.select(F.col("chief_id").alias("eid")).filter(F.col("eid").isNotNull())
    chief_names = (
        employees.join(chief_ids, "eid", "left_semi")
        .groupBy("eid")
        .agg(F.min(F.trim("last_name")).alias("chief_last_name"))
    )
    chiefs = departments.select("dep_id", "chief_id").join(
        chief_names, F.col("chief_id") == F.col("eid"), "left"
    ).select("dep_id", "chief_id", "chief_last_name")
    hired = (
        accepted.withColumn("eid", top + F.col("_seq"))
        .join(bands.select("position_id", F.col("min_salary").alias("salary")), "position_id", "left")
        .join(chiefs, "dep_id", "left")
    )
    outcomes = hired.select("req_id", "status", "eid", "salary", "chief_id", "chief_last_name").unionByName(
        judged.filter(F.col("status") != "ACCEPTED").select(
            "req_id",
            "status",
            F.lit(None).cast("bigint").alias("eid"),
            F.lit(None).cast("decimal(19,4)").alias("salary"),
            F.lit(None).cast("bigint").alias("chief_id"),
            F.lit(None).cast("string").alias("chief_last_name"),
        )
    )
    return HireResult(outcomes, employees.unionByName(new_employee_rows(outcomes, hires, as_of, hired_on)))


def new_employee_rows(outcomes: DataFrame, hires: DataFrame, as_of: date, hired_on: Column | None = None) -> DataFrame:
    """Employee rows of the accepted hires: id, salary and chief from the outcome,
    names, department and position from the request; other columns NULL."""
    accepted = outcomes.filter(F.col("status") == "ACCEPTED").select("req_id", "eid", "salary", "chief_id")
    asked = hires.select("req_id", "requested_at", "first_name", "last_name", "dep_id", "position_id")
    return accepted.join(asked, "req_id").select(
        "eid", "first_name", "last_name", "chief_id", "dep_id", "position_id", "salary",
        F.lit(None).cast("decimal(19,4)").alias("bonus"), F.lit(None).cast("string").alias("diploma"),
        (hired_on if hired_on is not None else F.lit(as_of)).alias("hiring_date"),
        *[F.lit(None).cast("string").alias(c) for c in ("city", "district", "street", "house", "flat")],
    )


HIRE_BATCH_SQL = f"""
WITH a AS ({ADMIT_BY_QUOTA_SQL}),
h AS {_kind_sql('HIRE')},
j AS (SELECT h.*, a.status FROM h JOIN a ON h.req_id = a.req_id),
acc AS (SELECT *, row_number() OVER (ORDER BY requested_at, req_id) AS seq FROM j WHERE status = 'ACCEPTED'),
m AS (SELECT coalesce(max(eid), 0) AS top FROM employees),
pb AS ({POSITION_BANDS_SQL}),
ln AS (SELECT eid, min(trim(last_name)) AS ln FROM employees GROUP BY eid)
SELECT acc.req_id, acc.status, m.top + acc.seq AS eid, pb.min_salary AS salary, d.chief_id, ln.ln AS chief_last_name
FROM acc CROSS JOIN m LEFT JOIN pb ON acc.position_id = pb.position_id
LEFT JOIN departments d ON acc.dep_id = d.dep_id LEFT JOIN ln ON d.chief_id = ln.eid
UNION ALL
SELECT req_id, status, NULL, NULL, NULL, NULL FROM j WHERE status <> 'ACCEPTED'
"""


# Transfers ----------------------------------------------------------------------


class TransferResult(NamedTuple):
    outcomes: DataFrame
    employees: DataFrame


def transfer(
    transfers: DataFrame, employees: DataFrame, vacancies: DataFrame, repeated_moves: bool = False
) -> TransferResult:
    """Move employees to the requested slot when it exists with a nonzero quota.

    Headcount is not checked. Two requests naming the same employee are both
    DUPLICATE_REQUEST, so accepted moves never conflict. With ``repeated_moves`` a person
    may move several times, and the last accepted request decides where they end up.
    """
    per_eid = transfers.filter(F.col("eid").isNotNull()).groupBy("eid").agg(F.count(F.lit(1)).alias("_n"))
    known = employees.select("eid").distinct().withColumn("_known", F.lit(True))
    open_slot = vacancies.filter("quantity <> 0").select("dep_id", "position_id", F.lit(True).alias("_slot")).distinct()
    status = (
        F.when((F.col("_n") > 1) & F.lit(not repeated_moves), "DUPLICATE_REQUEST")
        .when(F.col("_known").isNull(), "NO_DATA_FOUND")
        .when(F.col("_slot").isNull(), "NO_SUCH_SLOT")
        .otherwise("ACCEPTED")
    )
    judged = (
        transfers.join(per_eid, "eid", "left")
        .join(known, "eid", "left")
        .join(open_slot, ["dep_id", "position_id"], "left")
        .withColumn("status", status)
    )
    outcomes = judged.select("req_id", "eid", "dep_id", "position_id", "status")
    order = F.struct("requested_at", "req_id") if repeated_moves else F.col("req_id")
    last = F.max_by(F.struct("dep_id", "position_id"), order)
    moves = judged.filter(F.col("status") == "ACCEPTED").groupBy("eid").agg(last.alias("_to")).select(
        "eid", F.col("_to.dep_id").alias("_dep"), F.col("_to.position_id").alias("_pos"), F.lit(True).alias("_moved")
    )
    cols = [f.name for f in SCHEMAS["employees"].fields]
    moved = employees.join(moves, "eid", "left").select(
        *[
            F.when(F.col("_moved"), F.col("_dep" if c == "dep_id" else "_pos")).otherwise(F.col(c)).alias(c)
            if c in ("dep_id", "position_id")
            else F.col(c)
            for c in cols
        ]
    )
    return TransferResult(outcomes, moved)


TRANSFER_BATCH_SQL = f"""
WITH t AS {_kind_sql('TRANSFER')},
n AS (SELECT eid, count(*) AS n FROM t WHERE eid IS NOT NULL GROUP BY eid),
s AS (SELECT dep_id, position_id FROM vacancies GROUP BY ALL HAVING bool_or(quantity <> 0))
SELECT t.req_id, t.eid, t.dep_id, t.position_id,
  CASE WHEN n.n > 1 THEN 'DUPLICATE_REQUEST'
       WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.eid = t.eid) THEN 'NO_DATA_FOUND'
       WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.dep_id = t.dep_id AND s.position_id = t.position_id) THEN 'NO_SUCH_SLOT'
       ELSE 'ACCEPTED' END AS status
FROM t LEFT JOIN n ON t.eid = n.eid
"""


# Dismissals ---------------------------------------------------------------------


class DismissalResult(NamedTuple):
    replacements: DataFrame
    employees: DataFrame
    departments: DataFrame


def dismiss(dismissals: DataFrame, employees: DataFrame, departments: DataFrame) -> DismissalResult:
    """Remove dismissed employees; a department that lost its chief gets a replacement.

    The new chief is the largest remaining id holding the old chief's position,
    from any department (NULL if none, or if the old chief had no row).
    Subordinates keep their recorded chief.
    """
    gone = dismissals.filter(F.col("eid").isNotNull()).select("eid").distinct()
    remaining = employees.join(gone, "eid", "left_anti")
    best_by_position = remaining.groupBy("position_id").agg(F.max("eid").alias("_best"))
    old_positions = employees.join(gone, "eid", "left_semi").select(F.col("eid").alias("chief_id"), "position_id").distinct()
    lost = departments.join(gone.withColumnRenamed("eid", "chief_id"), "chief_id", "left_semi")
    replacements = (
        lost.select("dep_id", "chief_id")
        .join(old_positions, "chief_id", "left")
        .join(best_by_position, "position_id", "left")
        .groupBy("dep_id", "chief_id")
        .agg(F.max("_best").alias("new_chief_id"))
        .select("dep_id", F.col("chief_id").alias("old_chief_id"), "new_chief_id")
    )
    cols = [f.name for f in SCHEMAS["departments"].fields]
    new_departments = departments.join(
        replacements.select("dep_id", F.lit(True).alias("_lost"), "new_chief_id"), "dep_id", "left"
    ).select(*[F.when(F.col("_lost"), F.col("new_chief_id")).otherwise(F.col(c)).alias(c) if c == "chief_id" else F.col(c) for c in cols])
    return DismissalResult(replacements, remaining, new_departments)


DISMISSAL_BATCH_SQL = f"""
WITH g AS (SELECT DISTINCT eid FROM {_kind_sql('DISMISS')} WHERE eid IS NOT NULL),
rem AS (SELECT * FROM employees WHERE eid NOT IN (SELECT eid FROM g)),
best AS (SELECT position_id, max(eid) AS best FROM rem GROUP BY position_id),
op AS (SELECT DISTINCT eid, position_id FROM employees WHERE eid IN (SELECT eid FROM g))
SELECT d.dep_id, d.chief_id AS old_chief_id, max(best.best) AS new_chief_id
FROM departments d LEFT JOIN op ON op.eid = d.chief_id LEFT JOIN best ON best.position_id = op.position_id
WHERE d.chief_id IN (SELECT eid FROM g) GROUP BY d.dep_id, d.chief_id
"""


# Succession ---------------------------------------------------------------------


class SuccessionResult(NamedTuple):
    outcomes: DataFrame
    employees: DataFrame
    departments: DataFrame


def succeed_chief(
    successions: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    pay_categories: DataFrame,
    management_band: str = "Management",
) -> SuccessionResult:
    """Replace department chiefs by named successors from the same department.

    Checks in order: DUPLICATE_REQUEST (several requests for one department),
    NO_DATA_FOUND (successor not in that department), ALREADY_CHIEF, NO_CHIEF.
    An accepted successor gets no chief, the old chief's position and the
    management band's minimum; the department's staff report to them; the old
    chief's employee rows are removed (their pay rows stay).
    """
    per_dep = successions.filter(F.col("dep_id").isNotNull()).groupBy("dep_id").agg(F.count(F.lit(1)).alias("_n"))
    members = employees.select(F.col("eid").alias("new_chief_id"), "dep_id").distinct().withColumn("_member", F.lit(True))
    deps = departments.select("dep_id", F.col("chief_id").alias("old_chief_id"))
    status = (
        F.when(F.col("_n") > 1, "DUPLICATE_REQUEST")
        .when(F.col("_member").isNull(), "NO_DATA_FOUND")
        .when(F.col("new_chief_id") == F.col("old_chief_id"), "ALREADY_CHIEF")
        .when(F.col("old_chief_id").isNull(), "NO_CHIEF")
        .otherwise("ACCEPTED")
    )
    outcomes = (
        successions.join(per_dep, "dep_id", "left")
        .join(members, ["new_chief_id", "dep_id"], "left")
        .join(deps, "dep_id", "left")
        .select("req_id", "dep_id", "new_chief_id", "old_chief_id", status.alias("status"))
    )
    accepted = outcomes.filter(F.col("status") == "ACCEPTED")
    old_position = employees.groupBy(F.col("eid").alias("old_chief_id")).agg(F.max("position_id").alias("_old_pos"))
    floor = pay_categories.filter(F.rtrim("cat_name") == F.rtrim(F.lit(management_band))).agg(F.max("min_salary")).scalar()
    plan = accepted.join(old_position, "old_chief_id", "left").select(
        F.col("dep_id").alias("_dep"), F.col("new_chief_id").alias("_succ"), "old_chief_id", "_old_pos"
    )
    promoted = F.col("_s2").isNotNull()
    cols = [f.name for f in SCHEMAS["employees"].fields]
    rewrite = {
        "chief_id": F.when(promoted, F.lit(None).cast("bigint")).when(F.col("_succ").isNotNull(), F.col("_succ")).otherwise(F.col("chief_id")),
        "position_id": F.when(promoted, F.col("_old_pos")).otherwise(F.col("position_id")),
        "salary": F.when(promoted, floor).otherwise(F.col("salary")),
    }
    staff = employees.join(plan.drop("old_chief_id", "_old_pos"), F.col("dep_id") == F.col("_dep"), "left")
    successors = plan.select(F.col("_succ").alias("_s2"), "_old_pos").dropDuplicates(["_s2"])
    staff = staff.join(successors, F.col("eid") == F.col("_s2"), "left")
    removed = accepted.select(F.col("old_chief_id").alias("eid")).distinct()
    new_employees = (
        staff.select(*[rewrite.get(c, F.col(c)).alias(c) for c in cols])
        .join(removed, "eid", "left_anti")
        .select(*cols)
    )
    dcols = [f.name for f in SCHEMAS["departments"].fields]
    new_departments = departments.join(plan.select("_dep", "_succ"), F.col("dep_id") == F.col("_dep"), "left").select(
        *[F.coalesce(F.col("_succ"), F.col("chief_id")).alias(c) if c == "chief_id" else F.col(c) for c in dcols]
    )
    return SuccessionResult(outcomes, new_employees, new_departments)


CHIEF_SUCCESSION_SQL = f"""
WITH r AS {_kind_sql('NEW_CHIEF')},
n AS (SELECT dep_id, count(*) AS n FROM r WHERE dep_id IS NOT NULL GROUP BY dep_id)
SELECT r.req_id, r.dep_id, r.new_chief_id, d.chief_id AS old_chief_id,
  CASE WHEN n.n > 1 THEN 'DUPLICATE_REQUEST'
       WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.eid = r.new_chief_id AND e.dep_id = r.dep_id) THEN 'NO_DATA_FOUND'
       WHEN r.new_chief_id = d.chief_id THEN 'ALREADY_CHIEF'
       WHEN d.chief_id IS NULL THEN 'NO_CHIEF' ELSE 'ACCEPTED' END AS status
FROM r LEFT JOIN n ON r.dep_id = n.dep_id LEFT JOIN departments d ON r.dep_id = d.dep_id
"""


# Pay fills ----------------------------------------------------------------------


def fill_paychecks(fills: DataFrame, employees: DataFrame, paychecks: DataFrame, as_of: date, open_year: int) -> DataFrame:
    """Missing monthly pay rows for requested (employee, year) pairs.

    Months run from the month after the hiring month to December, or to the
    current month in the open year; the hiring year is ignored. Existing pay
    rows are looked up only for the requested employees (a semi-join that Spark
    can broadcast), so the pay table is filtered in place rather than shuffled.
    """
    wanted = fills.filter(F.col("eid").isNotNull() & F.col("pay_year").isNotNull()).select("eid", "pay_year").distinct()
    people = employees.join(wanted.select("eid").distinct(), "eid", "left_semi").groupBy("eid").agg(
        F.min(F.month("hiring_date")).alias("_hired_month"), F.max("salary").alias("salary")
    )
    last = F.when(F.col("pay_year") == open_year, F.lit(as_of.month)).otherwise(F.lit(12))
    months = F.filter(F.sequence(F.lit(1), F.lit(12)), lambda m: (m > F.col("_hired_month")) & (m <= last))
    rows = wanted.join(people, "eid").select(
        "eid",
        F.explode(F.transform(months, lambda m: F.make_date(F.col("pay_year"), m, F.lit(1)))).alias("pay_check_day"),
        "salary",
    )
    existing = paychecks.select("eid", "pay_check_day").join(wanted.select("eid").distinct(), "eid", "left_semi")
    return rows.join(existing, ["eid", "pay_check_day"], "left_anti").select(
        "eid", "pay_check_day", "salary", F.lit(None).cast("decimal(19,4)").alias("bonus")
    )


FILL_PAYCHECKS_SQL = f"""
WITH w AS (SELECT DISTINCT eid, pay_year FROM {_kind_sql('PAY_FILL')} WHERE eid IS NOT NULL AND pay_year IS NOT NULL),
p AS (SELECT eid, min(month(hiring_date)) AS hm, max(salary) AS salary FROM employees GROUP BY eid),
g AS (SELECT w.eid, make_date(w.pay_year, m, 1) AS pay_check_day, p.salary
      FROM w JOIN p ON w.eid = p.eid, range(1, 13) t(m)
      WHERE m > p.hm AND m <= CASE WHEN w.pay_year = 2026 THEN month(DATE '2026-12-15') ELSE 12 END)
SELECT g.eid, g.pay_check_day, g.salary, NULL::DECIMAL(19,4) AS bonus FROM g
WHERE NOT EXISTS (SELECT 1 FROM paychecks c WHERE c.eid = g.eid AND c.pay_check_day = g.pay_check_day)
"""
