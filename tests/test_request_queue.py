"""The request queue against a plain one-at-a-time replay on small invented firms."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rosterlab.functions.spans import covering_nodes, nodes_above
from rosterlab.operators import request_queue as Qu
from rosterlab.plans import jobs as J
from rosterlab.sources.schemas import SCHEMAS
from rosterlab.sources.tables import SnapshotWriter, current_snapshot, read_snapshot

BANDS = {1: ("Staff", 10), 2: ("Management", 90), 3: ("Staff", 10)}


def _firm(seed: int, n_requests: int = 90) -> dict[str, list[dict]]:
    """A few people, departments and slots, and many requests that get in each other's way."""
    rnd = random.Random(seed)
    pick = lambda top, none=0.0: None if rnd.random() < none else rnd.randint(1, top)
    people = [
        {"eid": n, "first_name": "F", "last_name": f"L{n}", "chief_id": pick(14, 0.3), "dep_id": pick(4, 0.1), "position_id": pick(3),
         "salary": None if n == 3 else Decimal(20 + n), "hiring_date": date(2020, rnd.randint(1, 12), 1), "street": "S"}
        for n in range(1, 15)
    ]
    people += [people[4], people[5] | {"dep_id": 1, "salary": Decimal(99)}, people[6] | {"dep_id": 2, "position_id": 3}]
    requests = []
    for n in range(1, n_requests + 1):
        kind = rnd.choice(["HIRE", "HIRE", "TRANSFER", "DISMISS", "NEW_CHIEF", "PAY_FILL", " hire ", "OTHER"])
        asks = {"first_name": "N", "last_name": f"N{n}", "position_id": pick(3), "dep_id": pick(4, 0.03), "eid": pick(30), "new_chief_id": pick(30), "pay_year": 2023 + pick(3)}
        fields = J.Rq.REQUIRED_FIELDS.get(kind.strip().upper(), ("eid",))
        at = datetime(2024, 1, 1) + timedelta(hours=rnd.randint(0, 24 * 200))
        requests.append({"req_id": n, "requested_at": at, "kind": kind} | {f: asks[f] for f in fields})
    return {
        "employees": people,
        "departments": [{"dep_id": d, "dep_name": f"D{d}", "chief_id": c, "city": "C", "street": "S", "house": "1"} for d, c in ((1, 1), (2, 6), (3, None), (4, 77))],
        "vacancies": [{"dep_id": d, "position_id": p, "quantity": rnd.randint(-1, 5)} for d in (1, 2, 3) for p in (1, 2, 3) if (d, p) != (3, 3)] + [{"dep_id": 1, "position_id": 1, "quantity": 4}],
        "positions": [{"position_id": p, "pos_name": f"P{p}", "cat_name": c} for p, (c, _) in BANDS.items()],
        "pay_categories": [{"cat_name": c, "min_salary": Decimal(m), "max_salary": Decimal(200)} for c, m in (("Staff", 10), ("Management", 90))],
        "paychecks": [{"eid": e, "pay_check_day": date(2024, m, 1), "salary": Decimal(1)} for e, m in ((1, 12), (2, 11), (16, 3))],
        "staff_requests": requests + requests[:5],
    }


def _replay(firm: dict[str, list[dict]]) -> tuple[dict, list, dict, list]:
    """Apply the requests one after another to plain Python tables."""
    staff = [dict(p) for p in firm["employees"]]
    chiefs = {d["dep_id"]: d["chief_id"] for d in firm["departments"]}
    paid = {(p["eid"], p["pay_check_day"]): p["salary"] for p in firm["paychecks"]}
    last_id = max([p["eid"] for p in staff] + [e for e, _ in paid])
    outcomes = {}
    for r in sorted({r["req_id"]: r for r in firm["staff_requests"]}.values(), key=lambda r: (r["requested_at"], r["req_id"])):
        kind, day, dep, position, eid = r["kind"].strip().upper(), r["requested_at"].date(), r.get("dep_id"), r.get("position_id"), r.get("eid")
        quotas = [v["quantity"] for v in firm["vacancies"] if (v["dep_id"], v["position_id"]) == (dep, position)]
        mine, status, n = [p for p in staff if p["eid"] == eid], "ACCEPTED", 0
        if kind not in J.Rq.REQUIRED_FIELDS:
            status = "UNKNOWN_KIND"
        elif any(r[f] is None for f in J.Rq.REQUIRED_FIELDS[kind]):
            status = "MISSING_FIELD"
        elif kind == "HIRE":
            seated = {p["eid"] for p in staff if (p["dep_id"], p["position_id"]) == (dep, position)}
            if not quotas:
                status = "NO_SUCH_SLOT"
            elif len(seated) + 1 > max(*quotas, 1):
                status = "NO_VACANCY"
            else:
                last_id += 1
                eid = last_id
                staff.append({"eid": eid, "chief_id": chiefs.get(dep), "dep_id": dep, "position_id": position, "salary": Decimal(BANDS[position][1]), "hiring_date": day})
        elif kind == "NEW_CHIEF":
            new, old = r["new_chief_id"], chiefs.get(dep)
            if not any(p["eid"] == new and p["dep_id"] == dep for p in staff):
                status = "NO_DATA_FOUND"
            elif new == old:
                status = "ALREADY_CHIEF"
            elif old is None:
                status = "NO_CHIEF"
            else:
                passed = min((p["position_id"] for p in staff if p["eid"] == old and p["position_id"]), default=None)
                for p in staff:
                    if p["dep_id"] == dep:
                        p["chief_id"] = new
                    if p["eid"] == new:
                        p.update(chief_id=None, position_id=passed, salary=Decimal(90))
                staff = [p for p in staff if p["eid"] != old]
                chiefs[dep] = new
        elif not mine:
            status = "NO_DATA_FOUND"
        elif kind == "TRANSFER":
            if any(quotas):
                for p in mine:
                    p.update(dep_id=dep, position_id=position)
            else:
                status = "NO_SUCH_SLOT"
        elif kind == "DISMISS":
            staff = [p for p in staff if p["eid"] != eid]
            held = {p["position_id"] for p in mine} - {None}
            for d in [d for d, c in chiefs.items() if c == eid]:
                chiefs[d] = max((p["eid"] for p in staff if p["position_id"] in held), default=None)
        else:
            last = day.month if r["pay_year"] == day.year else 12
            for month in range(min(p["hiring_date"].month for p in mine) + 1, last + 1):
                if (eid, first := date(r["pay_year"], month, 1)) not in paid:
                    paid[eid, first] = max((p["salary"] for p in mine if p["salary"] is not None), default=None)
                    n += 1
        outcomes[r["req_id"]] = (day, kind, status, eid, n)
    return outcomes, staff, chiefs, paid


def _write(spark, firm, folder):
    for name, rows in firm.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def _images(rows):
    return sorted(((p["eid"], p["chief_id"], p["dep_id"], p["position_id"], p["salary"], p["hiring_date"]) for p in rows), key=str)


def _check(spark, firm, out, got):
    outcomes, staff, chiefs, paid = _replay(firm)
    assert {r.req_id: tuple(r)[1:] for r in got.collect()} == outcomes and got.count() == len(outcomes)
    snapshot = current_snapshot(spark, f"{out}/apply_staff_requests")
    stored = lambda name: [r.asDict() for r in read_snapshot(spark, snapshot, name).collect()]
    assert {d["dep_id"]: d["chief_id"] for d in stored("departments")} == chiefs
    assert _images(stored("employees")) == _images(staff)
    assert {(p["eid"], p["pay_check_day"]): p["salary"] for p in stored("paychecks")} == paid and len(stored("paychecks")) == len(paid)


@pytest.mark.parametrize("seed", [1, 2])
def test_queue_equals_a_one_at_a_time_replay(spark, tmp_path, seed):
    firm, base, out = _firm(seed), str(tmp_path / "in"), str(tmp_path / "out")
    _write(spark, firm, base)
    _check(spark, firm, out, J.apply_staff_requests_by_day(spark, base, out=out))


def test_runs_continue_after_a_finished_day(spark, tmp_path):
    firm, base, out = _firm(7), str(tmp_path / "in"), str(tmp_path / "out")
    _write(spark, firm, base)
    earlier = None
    for through in (date(2023, 1, 1), date(2024, 3, 10), None):
        got = J.apply_staff_requests_by_day(spark, base, through=through, earlier=earlier, out=out)
        earlier = current_snapshot(spark, f"{out}/apply_staff_requests")
    _check(spark, firm, out, got)


def _until(firm, day):
    return firm | {"staff_requests": [r for r in firm["staff_requests"] if r["requested_at"].date() < day]}


def test_changed_rows_equal_the_difference_of_two_replays(spark, tmp_path):
    firm, since, until = _firm(5), date(2024, 2, 20), date(2024, 5, 1)
    _write(spark, firm, str(tmp_path))
    images = [{tuple(p.get(c) for c in Qu.IMAGE) for p in _replay(_until(firm, day))[1]} for day in (since, until)]
    want = [("DELETED", *i) for i in images[0] - images[1]] + [("INSERTED", *i) for i in images[1] - images[0]]
    assert len(want) > 10 and sorted(map(tuple, J.staff_changes(spark, str(tmp_path), since, until).collect()), key=str) == sorted(want, key=str)


def test_open_seats_equal_a_count_on_every_day(spark, tmp_path):
    firm = _firm(6)
    _write(spark, firm, str(tmp_path))
    days = [r["requested_at"].date() for r in firm["staff_requests"]]
    days = [min(days) + timedelta(days=n) for n in range((max(days) - min(days)).days + 1)]
    quotas: dict = {}
    for v in firm["vacancies"]:
        slot = v["dep_id"], v["position_id"]
        quotas[slot] = max(v["quantity"], quotas.get(slot, -9))
    want: dict = {}
    for day in days:
        staff = _replay(_until(firm, day + timedelta(days=1)))[1]
        for slot, quota in quotas.items():
            free = quota - len({p["eid"] for p in staff if (p["dep_id"], p["position_id"]) == slot})
            periods = want.setdefault(slot, [])
            if free > 0 and periods and periods[-1][1] == day - timedelta(days=1):
                periods[-1][1:] = [day, periods[-1][2] + free]
            elif free > 0:
                periods.append([day, day, free])
    want = sorted((*slot, *p) for slot, periods in want.items() for p in periods)
    assert want and sorted(map(tuple, J.open_seat_periods(spark, str(tmp_path)).collect())) == want


#: Keys with a row for each request or person; slots, departments and positions are few.
MANY = {"seq", "req_id", "eid", "chief_id"}


@pytest.mark.parametrize("name", ["staff_changes", "apply_staff_requests_by_day", "open_seat_periods"])
def test_requests_and_people_are_not_broadcast(spark, tmp_path, monkeypatch, name):
    _write(spark, _firm(3, 3), str(tmp_path))
    plans = []

    def watched(write, at):
        def run(*args):
            plans.append(args[at]._jdf.queryExecution().executedPlan().toString())
            return write(*args)

        return run

    monkeypatch.setattr(Qu, "stored", watched(Qu.stored, 0))
    monkeypatch.setattr(J, "cut_lineage", watched(J.cut_lineage, 0))
    monkeypatch.setattr(SnapshotWriter, "write", watched(SnapshotWriter.write, 2))
    watched(lambda rows: None, 0)(getattr(J, name)(spark, str(tmp_path)))
    keys = [set(re.findall(r"(\w+)#", found)) for plan in plans for found in re.findall(r"BroadcastHashJoin \[(.*?)\], \[", plan)]
    assert keys and not [k for k in keys if k & MANY]


def test_points_meet_the_ranges_around_them_once(spark):
    ranges = spark.createDataFrame([(a, b) for a in range(17) for b in range(a, 17)], "a long, b long")
    points = spark.range(16).withColumn("at", F.explode(nodes_above(F.col("id"), 4)))
    met = ranges.withColumn("at", F.explode(covering_nodes(F.col("a"), F.col("b"), 4))).join(points, "at")
    assert sorted((r.a, r.b, r.id) for r in met.collect()) == [(a, b, n) for a in range(17) for b in range(a, 17) for n in range(a, b)]
