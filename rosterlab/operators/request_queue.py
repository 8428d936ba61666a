"""Applying a queue of personnel requests in order, each seeing what all earlier ones changed.

A request depends on earlier ones in three ways: through the people it names, the chiefs of
departments, and the seats of slots. All requests are judged together, again and again. Each
round takes the hires, successions and replaced chiefs of the round before as given and
derives from them the history of every person, department and slot, and from these new
verdicts. The first request is right after the first round, and a request is right one round
after all those it depends on. Once a round changes nothing, every verdict is that of a
one-at-a-time replay. The number of rounds follows the longest chain of requests that
overturn each other, not the length of the queue.

Requests are numbered in (``requested_at``, ``req_id``) order by ``seq``, from 1.

Every round joins the same few tables. Those with a row per request or person are never
broadcast: each copy would be small enough, but all rounds together pass many through the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.ranking import ranked_by_bucket, ranked_in_time_order
from rosterlab.functions.spans import covering_nodes, nodes_above
from rosterlab.functions.spreading import never_broadcast
from rosterlab.operators.staffing import slot_headcount
from rosterlab.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What a round passes on: HIRED (``eid`` into a slot), CHIEF (``eid`` follows ``old_chief_id`` and
#: takes over ``position_id``) and LOST (a dismissed chief is replaced by ``eid``, or by nobody).
EFFECTS = "what string, seq bigint, eid bigint, dep_id bigint, position_id bigint, old_chief_id bigint"
#: Requests numbered together when new ids are given out.
BUCKET = 4096


class History(NamedTuple):
    """Everything that the queue changed: verdicts and the histories behind them."""

    queue: DataFrame
    people: DataFrame
    chiefs: DataFrame
    effects: DataFrame
    levels: int


def _place(dep: Column | str, position: Column | str) -> Column:
    dep, position = (F.col(c) if isinstance(c, str) else c for c in (dep, position))
    return F.named_struct(F.lit("dep_id"), dep.cast("bigint"), F.lit("position_id"), position.cast("bigint"))


def numbered_queue(checked: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Valid requests with ``seq``, the seats of the slot they name, and whether it takes transfers."""
    slots = vacancies.groupBy("dep_id", "position_id").agg(
        F.greatest(F.max("quantity"), F.lit(1)).alias("seats"), F.bool_or(F.col("quantity") != 0).alias("open")
    )
    person = F.when(F.col("kind") == "NEW_CHIEF", F.col("new_chief_id")).when(F.col("kind") != "HIRE", F.col("eid"))
    ranked = ranked_in_time_order(checked.filter("valid"), [], "requested_at", "req_id", "seq")
    return ranked.join(slots, ["dep_id", "position_id"], "left").select(
        "seq", "req_id", F.to_date("requested_at").alias("day"), "kind", person.alias("eid"), "dep_id", "position_id",
        "pay_year", "first_name", "last_name", "seats", F.coalesce("open", F.lit(False)).alias("open"),
    )


def _people(queue: DataFrame, effects: DataFrame, known: DataFrame) -> DataFrame:
    """Each event that names a person: whether they were on file, and their places before and after.

    ``known`` has the places of everyone employed at the start. ``after`` is null for events
    that change no place. ``moved`` says whether all rows of the person are in one place by
    then, and ``promoted`` whether they became a chief earlier.
    """
    named = queue.filter("kind <> 'HIRE'").select("seq", "kind", "eid", "dep_id", "position_id", "open")
    chief = effects.filter("what = 'CHIEF'")
    row = lambda df, kind, eid: df.select(
        "seq", F.lit(kind).alias("kind"), F.col(eid).alias("eid"), "dep_id", "position_id", F.lit(True).alias("open")
    )
    rows = (
        named.union(row(effects.filter("what = 'HIRED'"), "HIRED", "eid"))
        .union(row(chief, "PROMOTED", "eid"))
        .union(row(chief, "REPLACED", "old_chief_id"))
        .filter("eid is not null")
        .join(never_broadcast(known.select("eid", "places")), "eid", "left")
    )
    kind, seq = F.col("kind"), F.col("seq")
    person = Window.partitionBy("eid")
    earlier = person.orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(
        "since", F.when(F.col("places").isNotNull(), F.lit(0).cast("bigint")).otherwise(F.min(F.when(kind == "HIRED", seq)).over(person))
    )
    leaves = kind.isin("DISMISS", "REPLACED") & (seq > F.col("since"))
    rows = rows.withColumn("left_at", F.min(F.when(leaves, seq)).over(person))
    on_file = (F.col("since") < seq) & (F.col("left_at").isNull() | (seq <= F.col("left_at")))
    moves = (kind == "HIRED") | ((kind == "TRANSFER") & F.col("open") & (seq > F.col("since")))
    rows = rows.select(
        "*",
        F.coalesce(on_file, F.lit(False)).alias("on_file"),
        F.max(F.when(moves, F.struct("seq", "dep_id", "position_id"))).over(earlier).alias("_move"),
        F.max(F.when(kind == "PROMOTED", F.struct("seq", "position_id"))).over(earlier).alias("_rise"),
    )
    held = F.when(F.col("_move").isNotNull(), F.array(_place("_move.dep_id", "_move.position_id"))).otherwise(F.col("places"))
    promoted = lambda places, position: F.array_distinct(F.transform(places, lambda p: _place(p["dep_id"], position)))
    rose_last = F.col("_rise.seq") > F.coalesce("_move.seq", F.lit(0))
    before = F.when(rose_last, promoted(held, F.col("_rise.position_id"))).otherwise(held)
    rows = rows.withColumn("before", F.coalesce(before, F.array().cast(rows.schema["places"].dataType)))
    after = (
        F.when(kind == "HIRED", F.array(_place("dep_id", "position_id")))
        .when(~F.col("on_file"), None)
        .when((kind == "TRANSFER") & F.col("open"), F.array(_place("dep_id", "position_id")))
        .when(kind == "PROMOTED", promoted(F.col("before"), F.col("position_id")))
        .when(kind.isin("DISMISS", "REPLACED"), F.array().cast(rows.schema["places"].dataType))
    )
    return rows.select(
        "seq", "kind", "eid", "dep_id", "places", "on_file", "before", after.alias("after"),
        (F.col("_move").isNotNull() | kind.isin("HIRED", "TRANSFER")).alias("moved"),
        F.col("_rise").isNotNull().alias("promoted"),
        F.when(rose_last, F.col("_rise.seq")).alias("position_from"),
        F.col("position_id"),
    )


def _chiefs(people: DataFrame, effects: DataFrame, departments: DataFrame) -> DataFrame:
    """Each event that names a chief: the department's chief before it, and the one it sets.

    A department without a chief never gets one again: successions need a chief to follow.
    """
    start = departments.select(
        F.lit(0).cast("bigint").alias("seq"), F.lit("START").alias("kind"), "dep_id", F.col("chief_id").alias("eid"), F.lit(True).alias("sets")
    )
    in_place = F.exists("before", lambda p: p["dep_id"] == F.col("dep_id"))
    asked = people.filter("kind = 'NEW_CHIEF'").select(
        "seq", "kind", "dep_id", "eid", (F.col("on_file") & F.coalesce(in_place, F.lit(False))).alias("sets")
    )
    lost = effects.filter("what = 'LOST'").select("seq", F.lit("LOST").alias("kind"), "dep_id", "eid", F.lit(True).alias("sets"))
    department = Window.partitionBy("dep_id")
    earlier = department.orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    vacant = F.min(F.when((F.col("kind") != "NEW_CHIEF") & F.col("eid").isNull(), F.col("seq"))).over(department)
    rows = start.union(asked).union(lost).select(
        "*", vacant.alias("_vacant"), F.max(F.when(F.col("sets"), F.struct("seq", "kind", "eid"))).over(earlier).alias("_last"),
        F.max(F.col("kind") == "START").over(department).alias("_exists"),
    )
    led = F.col("_exists") & (F.col("_vacant").isNull() | (F.col("seq") <= F.col("_vacant")))
    return rows.select(
        "seq", "kind", "dep_id", "eid", F.when(led, F.col("_last.eid")).alias("chief_before"), (F.col("sets") & led).alias("sets"),
        F.when(F.col("kind") == "NEW_CHIEF", F.when(~F.col("sets"), "NO_DATA_FOUND")
               .when(led & (F.col("_last.eid") == F.col("eid")), "ALREADY_CHIEF")
               .when(~led | F.col("_last.eid").isNull(), "NO_CHIEF").otherwise("ACCEPTED")).alias("status"),
    )


def _with_end(rows: DataFrame, key: str) -> DataFrame:
    """Add ``until``, the ``seq`` of the key's next row; null for its last."""
    return rows.withColumn("until", F.lead("seq").over(Window.partitionBy(key).orderBy("seq")))


def _tenures(chiefs: DataFrame) -> DataFrame:
    """(``dep_id``, ``chief_id``, ``seq``, ``until``): who led a department after ``seq`` up to ``until``."""
    return _with_end(chiefs.filter("sets"), "dep_id").filter("eid is not null").select("dep_id", F.col("eid").alias("chief_id"), "seq", "until")


def _changes(people: DataFrame) -> DataFrame:
    """Every place history: the places held from ``seq`` on, until ``until``."""
    start = people.filter("places is not null").dropDuplicates(["eid"]).select(
        "eid", F.lit(0).cast("bigint").alias("seq"), F.col("places").alias("after"), F.lit(False).alias("moved")
    )
    return _with_end(start.union(people.filter("after is not null").select("eid", "seq", "after", "moved")), "eid")


def _replacements(people: DataFrame, chiefs: DataFrame, known: DataFrame, levels: int) -> DataFrame:
    """For each dismissed chief, the largest id then holding one of their positions, in any department."""
    gone = people.filter("kind = 'DISMISS' and on_file").select(F.col("eid").alias("chief_id"), F.col("seq").alias("at"), "before")
    lost = gone.join(never_broadcast(_tenures(chiefs)), "chief_id").filter("at > seq and (until is null or at <= until)")
    lost = stored(lost.select("dep_id", "chief_id", F.col("at").alias("seq"), F.col("before.position_id").alias("positions")))
    wanted = lost.select("seq", F.explode(F.array_distinct("positions")).alias("position_id")).filter("position_id is not null").distinct()
    positions = wanted.select("position_id").distinct()
    holding = lambda rows, places: rows.withColumn("position_id", F.explode(F.array_distinct(F.col(f"{places}.position_id")))).join(
        positions, "position_id", "left_semi"
    )
    settled = holding(known.join(never_broadcast(people.select("eid").distinct()), "eid", "left_anti"), "places").groupBy("position_id").agg(F.max("eid").alias("_settled"))
    end = F.coalesce("until", F.lit(2**levels).cast("bigint"))
    moving = holding(_changes(people), "after").join(settled, "position_id", "left").filter("_settled is null or eid > _settled")
    best = (
        moving.select("position_id", "eid", F.explode(covering_nodes(F.col("seq"), end, levels)).alias("at"))
        .groupBy("position_id", "at")
        .agg(F.max("eid").alias("_moving"))
    )
    found = (
        wanted.select("seq", "position_id", F.explode(nodes_above(F.col("seq"), levels)).alias("at"))
        .join(never_broadcast(best), ["position_id", "at"], "left")
        .join(settled, "position_id", "left")
        .groupBy("seq")
        .agg(F.max(F.greatest("_moving", "_settled")).alias("eid"))
    )
    return lost.join(never_broadcast(found), "seq", "left").select(
        F.lit("LOST").alias("what"), "seq", "eid", "dep_id", F.lit(None).cast("bigint").alias("position_id"), F.col("chief_id").alias("old_chief_id")
    )


def _admitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hires that find a free seat, from the events of whole slots in order.

    An event either changes the headcount by ``change``, or (0) asks for a seat.
    """
    slot, held = None, 0
    for pdf in batches:
        accepted = []
        for dep, position, seq, change, seats, headcount in zip(*(pdf[c] for c in pdf.columns)):
            if slot != (dep, position):
                slot, held = (dep, position), headcount
            if change:
                held += change
            elif held < seats:
                held += 1
                accepted.append(seq)
        yield pd.DataFrame({"seq": pd.Series(accepted, dtype="int64")})


def _hires(queue: DataFrame, people: DataFrame, headcount: DataFrame, last_id: int) -> DataFrame:
    """Accepted hires, given when people enter and leave each slot.

    While verdicts can change, a new person is known by ``last_id`` plus the hire's ``seq``:
    this keeps the order of the ids given out in the end, and no other hire can shift it.
    """
    slot = ["dep_id", "position_id"]
    asked = queue.filter("kind = 'HIRE' and seats is not null")
    moved = people.filter("after is not null and kind <> 'HIRED'")
    change = lambda places, n: moved.select(F.explode(places).alias("p"), "seq", F.lit(n).alias("change")).select("p.*", "seq", "change")
    changes = change(F.array_except("after", "before"), 1).union(change(F.array_except("before", "after"), -1))
    wanted = asked.groupBy(*slot).agg(F.max("seats").alias("seats")).join(never_broadcast(headcount), slot, "left")
    events = asked.select(*slot, "seq", F.lit(0).alias("change")).union(changes).join(never_broadcast(wanted), slot)
    events = events.select(*slot, "seq", "change", "seats", F.coalesce("headcount", F.lit(0)).alias("headcount"))
    ordered = events.repartition(*slot).sortWithinPartitions(*slot, "seq")
    accepted = ordered.mapInPandas(_admitted, "seq bigint").join(never_broadcast(asked.select("seq", *slot)), "seq")
    return accepted.select(
        F.lit("HIRED").alias("what"), "seq", (F.col("seq") + last_id).alias("eid"), *slot, F.lit(None).cast("bigint").alias("old_chief_id")
    )


def _issued_ids(effects: DataFrame, last_id: int) -> DataFrame:
    """The final id (``issued``) of each new person (``eid``), counting up from ``last_id``."""
    hired = effects.filter("what = 'HIRED'").select("seq", "eid")
    ranked = ranked_by_bucket(hired, [], F.floor(F.col("seq") / BUCKET), ["seq"])
    return ranked.select("eid", (F.col("rank") + last_id).alias("issued"))


def _renamed(rows: DataFrame, column: str, names: DataFrame, last_id: int) -> DataFrame:
    """Replace ids above ``last_id`` by their second name in ``names`` (id, name); one without is negated."""
    names = names.toDF("_id", "_name")
    name = F.when(F.col(column) > last_id, F.coalesce("_name", -F.col(column))).otherwise(F.col(column)).alias(column)
    return rows.join(never_broadcast(names), F.col(column) == F.col("_id"), "left").select(*[name if c == column else F.col(c) for c in rows.columns])


def _successions(people: DataFrame, chiefs: DataFrame) -> DataFrame:
    """Accepted successions, with the smallest position that the old chief held.

    A chief who got the position from the succession before passes on what that one did. So a
    row of successions hands a position down at once, and not by one chief a round.
    """
    replaced = people.filter("kind = 'REPLACED'").select(
        "seq", F.col("eid").alias("chief_before"), "position_from",
        F.when(F.col("on_file"), F.array_min(F.col("before.position_id"))).alias("position_id"),
    )
    accepted = chiefs.filter("status = 'ACCEPTED'").select("seq", "dep_id", "eid", "chief_before").join(never_broadcast(replaced), ["seq", "chief_before"], "left")
    department = Window.partitionBy("dep_id").orderBy("seq")
    accepted = accepted.withColumn("_handed", F.coalesce(F.col("position_from") == F.lag("seq").over(department), F.lit(False)))
    own = F.when(~F.col("_handed"), F.struct("position_id"))
    passed = F.last(own, ignorenulls=True).over(department.rowsBetween(Window.unboundedPreceding, 0))
    return accepted.select(F.lit("CHIEF").alias("what"), "seq", "eid", "dep_id", passed["position_id"].alias("position_id"), F.col("chief_before").alias("old_chief_id"))


def judge_queue(
    checked: DataFrame, employees: DataFrame, departments: DataFrame, vacancies: DataFrame, last_id: int
) -> History:
    """Judge all valid requests of ``checked`` until no verdict changes any more.

    ``last_id`` is the largest id given out so far; new ids follow it.
    """
    queue = stored(numbered_queue(checked, vacancies))
    levels = max(1, int(queue.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]).bit_length())
    known = stored(employees.groupBy("eid").agg(F.collect_set(_place("dep_id", "position_id")).alias("places")))
    headcount = stored(slot_headcount(employees))
    effects, before = queue.sparkSession.createDataFrame([], EFFECTS), (0, None)
    # Requests and departments may name an id that is only given out on the way.
    ahead = queue.select("eid").union(departments.select("chief_id")).filter(F.col("eid") > last_id).limit(1).count() > 0
    asked, led = queue, departments
    while True:
        if ahead:
            ids = stored(_issued_ids(effects, last_id).select("issued", "eid"))
            asked, led = _renamed(queue, "eid", ids, last_id), _renamed(departments, "chief_id", ids, last_id)
        people = stored(_people(asked, effects, known))
        chiefs = stored(_chiefs(people, effects, led))
        found = _hires(queue, people, headcount, last_id).union(_successions(people, chiefs))
        effects = stored(found.union(_replacements(people, chiefs, known, levels)))
        after = tuple(effects.agg(F.count("*"), F.bit_xor(F.xxhash64(*effects.columns))).first())
        if after == before:
            break
        before = after
    ids = stored(_issued_ids(effects, last_id))
    for column in ("eid", "old_chief_id"):
        effects = _renamed(effects, column, ids, last_id)
    effects = stored(effects.withColumns({c: F.abs(c) for c in ("eid", "old_chief_id")}))
    people = stored(_people(queue, effects, known))
    return History(queue, people, stored(_chiefs(people, effects, departments)), effects, levels)


def before_day(history: History, day: date) -> History:
    """The history as it was when ``day`` began."""
    last = history.queue.filter(F.col("day") < F.lit(day)).agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    earlier = lambda rows: rows.filter(F.col("seq") <= last)
    return history._replace(
        queue=earlier(history.queue), people=earlier(history.people), chiefs=earlier(history.chiefs), effects=earlier(history.effects)
    )


# What the verdicts change ---------------------------------------------------------------


def verdicts(history: History) -> DataFrame:
    """(``seq``, ``status``, ``new_eid``) of every request; ``new_eid`` for accepted hires."""
    no_id = F.lit(None).cast("bigint").alias("new_eid")
    found = F.when(~F.col("on_file"), "NO_DATA_FOUND").when((F.col("kind") == "TRANSFER") & F.col("after").isNull(), "NO_SUCH_SLOT")
    named = history.people.filter(F.col("kind").isin("TRANSFER", "DISMISS", "PAY_FILL")).select("seq", found.otherwise("ACCEPTED").alias("status"), no_id)
    succession = history.chiefs.filter("kind = 'NEW_CHIEF'").select("seq", "status", no_id)
    hired = history.effects.filter("what = 'HIRED'").select("seq", F.col("eid").alias("new_eid"))
    refused = F.when(F.col("seats").isNull(), "NO_SUCH_SLOT").otherwise("NO_VACANCY")
    hires = history.queue.filter("kind = 'HIRE'").join(never_broadcast(hired), "seq", "left").select(
        "seq", F.when(F.col("new_eid").isNotNull(), "ACCEPTED").otherwise(refused).alias("status"), "new_eid"
    )
    return named.union(succession).union(hires)


def hired_rows(history: History, employees: DataFrame, bands: DataFrame) -> DataFrame:
    """Employee rows of the accepted hires, as they were on the day of the hire."""
    end = F.coalesce("until", F.lit(2**history.levels - 1).cast("bigint")) + 1
    tenures = _tenures(history.chiefs).select("dep_id", "chief_id", F.explode(covering_nodes(F.col("seq") + 1, end, history.levels)).alias("at"))
    hired = history.effects.filter("what = 'HIRED'").select("seq", "eid", "dep_id", "position_id")
    asked = hired.select("seq", "dep_id", F.explode(nodes_above(F.col("seq"), history.levels)).alias("at"))
    led = asked.join(never_broadcast(tenures), ["dep_id", "at"]).select("seq", "chief_id")
    pay = bands.select("position_id", F.col("min_salary").alias("salary"))
    rows = hired.join(never_broadcast(history.queue.select("seq", "first_name", "last_name", F.col("day").alias("hiring_date"))), "seq")
    rows = rows.join(never_broadcast(led), "seq", "left").join(pay, "position_id", "left")
    return rows.select(
        *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in employees.schema.fields]
    )


def _new_chiefs(history: History) -> DataFrame:
    """The last chief whom a succession gave each person that the queue names.

    ``everywhere`` holds for all rows of a person; ``by_department`` for rows of one department,
    while a person's rows still disagree about it. Both are (seq, chief), null if nothing changed.
    """
    levels = history.levels
    successions = (
        history.effects.filter("what = 'CHIEF'")
        .select("dep_id", F.struct("seq", F.col("eid").alias("chief_id")).alias("given"), F.explode(nodes_above(F.col("seq"), levels)).alias("at"))
        .groupBy("dep_id", "at")
        .agg(F.max("given").alias("given"))
    )
    stays = _changes(history.people).select(
        "eid", "moved", F.explode(F.array_distinct("after.dep_id")).alias("dep_id"),
        covering_nodes(F.col("seq") + 1, F.coalesce("until", F.lit(2**levels).cast("bigint")), levels).alias("nodes"),
    )
    given = stays.withColumn("at", F.explode("nodes")).join(never_broadcast(successions), ["dep_id", "at"]).groupBy("eid", "moved", "dep_id").agg(F.max("given").alias("given"))
    own = history.people.filter("kind = 'PROMOTED' and on_file").select(
        "eid", F.lit(True).alias("moved"), F.lit(None).cast("bigint").alias("dep_id"), F.struct("seq", F.lit(None).cast("bigint").alias("chief_id")).alias("given")
    )
    return given.union(own.select(*given.columns)).groupBy("eid").agg(
        F.max(F.when(F.col("moved"), F.col("given"))).alias("everywhere"),
        F.map_from_entries(F.collect_list(F.when(~F.col("moved"), F.struct("dep_id", "given")))).alias("by_department"),
    )


def employees_after(history: History, employees: DataFrame, new_rows: DataFrame, management_pay: Column) -> DataFrame:
    """The employees table once the whole queue has taken effect."""
    kind, at = F.col("kind"), F.col("seq")
    moved = F.when((kind == "TRANSFER") & F.col("after").isNotNull(), F.struct(at, "dep_id", "position_id"))
    rose = F.when((kind == "PROMOTED") & F.col("on_file"), F.struct(at, "position_id"))
    ends = history.people.groupBy("eid").agg(
        F.bool_or(kind.isin("DISMISS", "REPLACED") & F.col("on_file")).alias("_gone"), F.max(moved).alias("_move"), F.max(rose).alias("_rise")
    )
    ends = ends.join(never_broadcast(_new_chiefs(history)), "eid", "left")
    last = history.effects.filter("what = 'CHIEF'").groupBy("dep_id").agg(F.max(F.struct("seq", F.col("eid").alias("chief_id"))).alias("_led"))
    rows = employees.unionByName(new_rows).join(never_broadcast(ends), "eid", "left").join(last, "dep_id", "left").filter("_gone is null or not _gone")
    own = F.greatest("everywhere", F.try_element_at("by_department", F.col("dep_id")))
    given = F.when(F.col("_gone").isNull(), F.col("_led")).otherwise(own)
    rose_last = F.col("_rise.seq") > F.coalesce("_move.seq", F.lit(0))
    values = {
        "chief_id": F.when(given.isNotNull(), given["chief_id"]).otherwise(F.col("chief_id")),
        "dep_id": F.when(F.col("_move").isNotNull(), F.col("_move.dep_id")).otherwise(F.col("dep_id")),
        "position_id": F.when(rose_last, F.col("_rise.position_id")).when(F.col("_move").isNotNull(), F.col("_move.position_id")).otherwise(F.col("position_id")),
        "salary": F.when(F.col("_rise").isNotNull(), management_pay).otherwise(F.col("salary")),
    }
    return rows.select(*[values.get(c, F.col(c)).alias(c) for c in employees.columns])


def departments_after(history: History, departments: DataFrame) -> DataFrame:
    """The departments table once the whole queue has taken effect."""
    last = history.chiefs.filter("sets").groupBy("dep_id").agg(F.max(F.struct("seq", "eid")).alias("_last"))
    chief = F.col("_last.eid").alias("chief_id")
    return departments.join(last, "dep_id").select(*[chief if c == "chief_id" else F.col(c) for c in departments.columns])


def filled_paychecks(
    history: History, employees: DataFrame, new_rows: DataFrame, paychecks: DataFrame, management_pay: Column
) -> DataFrame:
    """Pay rows that the queue creates, each with the ``seq`` of the first request that asks for it.

    Months run from the one after the hiring month to December, or to the month of the request
    if it asks for its own year. Pay is what the person earned at that moment.
    """
    fills = history.people.filter("kind = 'PAY_FILL' and on_file").select("seq", "eid", "promoted")
    fills = fills.join(never_broadcast(history.queue.select("seq", "day", "pay_year")), "seq")
    asked = never_broadcast(fills.select("eid").distinct())
    people = employees.unionByName(new_rows).join(asked, "eid", "left_semi").groupBy("eid").agg(
        F.min(F.month("hiring_date")).alias("_hired"), F.max("salary").alias("_salary")
    )
    last = F.when(F.col("pay_year") == F.year("day"), F.month("day")).otherwise(12)
    months = F.filter(F.sequence(F.lit(1), F.lit(12)), lambda m: (m > F.col("_hired")) & (m <= last))
    rows = fills.join(never_broadcast(people), "eid").select(
        "eid", F.explode(F.transform(months, lambda m: F.make_date("pay_year", m, F.lit(1)))).alias("pay_check_day"),
        F.struct("seq", F.when(F.col("promoted"), management_pay).otherwise(F.col("_salary")).alias("salary")).alias("_first"),
    )
    rows = rows.groupBy("eid", "pay_check_day").agg(F.min("_first").alias("_first"))
    on_file = paychecks.select("eid", "pay_check_day").join(asked, "eid", "left_semi")
    return rows.join(never_broadcast(on_file), ["eid", "pay_check_day"], "left_anti").select(
        "eid", "pay_check_day", "_first.salary", F.lit(None).cast("decimal(19,4)").alias("bonus"), "_first.seq"
    )


IMAGE = ("eid", "chief_id", "dep_id", "position_id", "salary")


def changed_images(before: DataFrame, after: DataFrame) -> DataFrame:
    """Staff rows, by their ``IMAGE`` columns, that only one of two tables has.

    Those of ``before`` are DELETED and those of ``after`` INSERTED; a changed row is both.
    """
    side = lambda rows, name: rows.select(*IMAGE, F.lit(name).alias("change"))
    both = side(before, "DELETED").union(side(after, "INSERTED")).groupBy(*IMAGE)
    return both.agg(F.min("change").alias("change"), F.max("change").alias("_last")).filter("change = _last").select("change", *IMAGE)


def open_seat_periods(history: History, employees: DataFrame, vacancies: DataFrame, first: date, last: date) -> DataFrame:
    """Unbroken runs of days, from ``first`` to ``last``, on which a slot had open seats.

    A day counts as it was after its last request. ``seat_days`` adds up the open seats.
    """
    slot = ["dep_id", "position_id"]
    moved = history.people.filter("after is not null").join(never_broadcast(history.queue.select("seq", "day")), "seq")
    change = lambda places, n: moved.select("day", F.explode(places).alias("p"), F.lit(n).alias("taken")).select("p.*", "day", "taken")
    start = vacancies.groupBy(*slot).agg(F.max("quantity").alias("quota")).join(never_broadcast(slot_headcount(employees)), slot, "left")
    taken = (
        change(F.array_except("after", "before"), 1)
        .union(change(F.array_except("before", "after"), -1))
        .join(never_broadcast(start.select(*slot)), slot, "left_semi")
        .select(*slot, "day", "taken")
        .union(start.select(*slot, F.lit(first).alias("day"), F.coalesce("headcount", F.lit(0)) - F.col("quota")))
        .groupBy(*slot, "day")
        .agg(F.sum("taken").alias("taken"))
    )
    days = Window.partitionBy(*slot).orderBy("day")
    rows = taken.select(
        *slot, "day", (-F.sum("taken").over(days)).alias("open"), F.coalesce(F.lead("day").over(days), F.date_add(F.lit(last), 1)).alias("next")
    )
    begins = (F.col("open") > 0) & (F.coalesce(F.lag("open").over(days), F.lit(0)) <= 0)
    rows = rows.withColumn("_begins", begins).withColumn("period", F.count_if("_begins").over(days)).filter("open > 0")
    return rows.groupBy(*slot, "period").agg(
        F.min("day").alias("open_from"), F.date_sub(F.max("next"), 1).alias("open_to"),
        F.sum(F.col("open") * F.date_diff("next", "day")).cast("bigint").alias("seat_days"),
    ).drop("period")
