"""Hand-derived answers on a small fixture.

All rows here are made up for the test: three pay bands, four positions, three
departments, seven employees, a few pay rows and one board with five pieces.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from rosterlab.operators import bands as B
from rosterlab.operators import bonus, cascade, grid, moves, reports, requests, staffing
from rosterlab.sources.schemas import SCHEMAS

AS_OF = date(2018, 5, 15)
MGMT, SPEC, TRAINEE = "Руководство", "Специалист", "Стажер"
D = Decimal


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture(scope="module")
def t(spark):
    cats = [(MGMT, D(30000), D(60000)), (SPEC, D(9000), D(20000)), (TRAINEE, D(8000), D(10000))]
    pos = [(1, "Head", None, MGMT), (2, "Engineer", None, SPEC), (3, "Intern", None, TRAINEE), (4, "Recruiter", None, SPEC)]
    deps = [
        (1, "Отдел кадров", 1, "C", None, "Oak", "1", None),
        (2, "IT", 2, "C", None, "Elm", "1", None),
        (3, "Archive", None, "C", None, "Ash", "1", None),
    ]
    vac = [(1, 1, 1), (4, 1, 1), (1, 2, 1), (2, 2, 2), (3, 2, 1), (4, 2, 0)]
    people = [
        (1, None, 1, 1, 40000, 1000, "MBA", date(2015, 3, 10), "Oak"),
        (2, None, 2, 1, 35000, None, None, date(2016, 12, 5), "Oak"),
        (3, 1, 1, 4, 9000, None, "BSc", date(2018, 2, 15), "Elm"),
        (4, 2, 2, 3, 8500, None, None, date(2017, 9, 1), "Elm"),
        (5, 2, 2, 3, 7000, 0, None, date(2018, 1, 20), "Ash"),
        (6, None, None, 2, None, None, None, date(2018, 4, 2), "Oak"),
        (16, 2, 2, 2, 15000, 500, "MSc", date(2017, 6, 30), "Elm"),
    ]
    emp = [
        (e, f"F{e}", f"L{e}", c, d, p, None if s is None else D(s), None if b is None else D(b), dip, h, "C", None, st, "1", None)
        for e, c, d, p, s, b, dip, h, st in people
    ]
    pay = [
        (1, date(2018, 5, 1), D(40000), D(0)),
        (3, date(2018, 5, 1), D(9000), None),
        (16, date(2018, 4, 1), D(14000), D(100)),
        (16, date(2018, 5, 1), D(14000), D(100)),
    ]
    men = [(1, 1, "white ", "pawn  "), (1, 2, "black ", "pawn  "), (1, 3, "white ", "knight"),
           (1, 4, "black ", "rook  "), (1, 5, "black ", "bishop")]
    placed = [(1, 1, "d", "4"), (1, 2, "e", "5"), (1, 3, "c", "5"), (1, 4, "d", "5"), (1, 5, "b", "6")]
    out = {
        "pay_categories": _df(spark, "pay_categories", cats),
        "positions": _df(spark, "positions", pos),
        "departments": _df(spark, "departments", deps),
        "vacancies": _df(spark, "vacancies", vac),
        "employees": _df(spark, "employees", emp),
        "paychecks": _df(spark, "paychecks", pay),
        "chessmen": _df(spark, "chessmen", men),
        "placements": _df(spark, "placements", placed),
    }
    out["bands"] = B.position_bands(out["positions"], out["pay_categories"])
    return out


def _requests(spark, rows):
    """Request rows from dicts; unnamed columns are NULL."""
    names = [f.name for f in SCHEMAS["staff_requests"].fields]
    full = []
    for i, r in enumerate(rows):
        base = {"req_id": i + 1, "requested_at": datetime(2018, 5, 15, 9, i), **r}
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, SCHEMAS["staff_requests"])


def _ids(df, col="eid"):
    return sorted(r[col] for r in df.collect())


def test_reports(t):
    assert sorted(r[0] for r in reports.list_positions(t["positions"]).select("pos_name").collect()) == ["Engineer", "Head", "Intern", "Recruiter"]
    assert {r[0] for r in reports.list_departments(t["departments"]).select("dep_name").collect()} == {"Отдел кадров", "IT", "Archive"}
    assert [(r.pos_name, r.min_salary, r.max_salary) for r in staffing.open_positions(t["bands"], t["vacancies"], t["employees"]).collect()] == [("Engineer", D(9000), D(20000))]
    assert _ids(reports.employees_in_category(t["employees"], t["bands"], SPEC)) == [3, 6, 16]
    assert _ids(reports.department_roster(t["employees"], t["departments"], "Отдел кадров")) == [1, 3]
    assert _ids(reports.employees_without_bonus(t["employees"], t["positions"])) == [2, 3, 4, 6]
    assert _ids(reports.employees_on_office_street(t["employees"], t["departments"])) == [1, 4, 16]
    assert _ids(reports.employees_with_diploma(t["employees"])) == [1, 3, 16]
    states = {(r.dep_id, r.state) for r in staffing.departments_by_staffing(t["departments"], t["vacancies"], t["employees"]).collect()}
    assert states == {(2, "deficit"), (2, "surplus"), (1, "saturated"), (2, "saturated")}
    only = staffing.departments_by_staffing(t["departments"], t["vacancies"], t["employees"], "saturated")
    assert _ids(only, "dep_id") == [1, 2]
    assert _ids(reports.employees_with_diploma(t["employees"], "MSc")) == [16]


def test_band_check_and_vacancies(t):
    flags = {r.eid: r.out_of_band for r in B.band_check(t["employees"], t["bands"]).collect()}
    assert flags == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 6: 1, 16: 0}
    seats = {(r.position_id, r.dep_id): r.open_seats for r in staffing.vacancy_count(t["vacancies"], t["employees"]).collect()}
    assert (seats[(2, 2)], seats[(3, 2)], seats[(4, 2)], seats.get((2, 1))) == (1, -1, 0, None)


def test_diagonal_targets(t):
    pairs = {(r.source_cid, r.cid) for r in grid.diagonal_targets(t["placements"], t["chessmen"]).collect()}
    assert pairs == {(1, 2), (2, 1), (3, 5), (5, 3)}
    pawns = {(r.source_cid, r.cid) for r in grid.diagonal_targets(t["placements"], t["chessmen"], "pawn").collect()}
    assert pawns == {(1, 2), (2, 1)}


def test_fill_paychecks(spark, t):
    fills = _requests(spark, [{"kind": "PAY_FILL", "eid": e, "pay_year": y} for e, y in [(3, 2018), (4, 2017), (4, 2018), (2, 2017), (99, 2017)]])
    got = sorted((r.eid, r.pay_check_day) for r in requests.fill_paychecks(fills, t["employees"], t["paychecks"], AS_OF, 2018).collect())
    assert got == [(3, date(2018, 3, 1)), (3, date(2018, 4, 1)), (4, date(2017, 10, 1)), (4, date(2017, 11, 1)), (4, date(2017, 12, 1))]


def test_hiring(spark, t):
    hires = _requests(spark, [{"kind": "HIRE", "first_name": "A", "last_name": "B", "position_id": p, "dep_id": 2} for p in (2, 2, 4, 4)])
    res = requests.hire(hires, t["vacancies"], t["employees"], t["departments"], t["bands"], AS_OF)
    got = {r.req_id: (r.status, r.eid, r.salary, r.chief_last_name) for r in res.outcomes.collect()}
    assert got[1] == ("ACCEPTED", 17, D(9000), "L2")
    assert got[2][0] == "NO_VACANCY"
    assert got[3] == ("ACCEPTED", 18, D(9000), "L2")  # an empty slot admits one even at quota 0
    assert got[4][0] == "NO_VACANCY"
    assert res.employees.count() == 9


def test_admission(spark, t):
    asks = _requests(spark, [{"kind": "HIRE", "position_id": p, "dep_id": d} for p, d in [(2, 2), (3, 2), (2, 1), (2, None)]])
    got = [r.status for r in requests.admit_by_quota(asks, t["vacancies"], t["employees"]).orderBy("req_id").collect()]
    assert got == ["ACCEPTED", "NO_VACANCY", "NO_SUCH_SLOT", "NO_SUCH_SLOT"]
    offers = _requests(spark, [{"kind": "HIRE", "position_id": 2, "offered_salary": s} for s in (D(9000), D(20000), D("20000.0001"), None)])
    got = [r.status for r in requests.admit_by_band(offers, t["bands"]).orderBy("req_id").collect()]
    assert got == ["ACCEPTED", "ACCEPTED", "OUT_OF_BAND", "OUT_OF_BAND"]


def test_succession(spark, t):
    res = requests.succeed_chief(_requests(spark, [{"kind": "NEW_CHIEF", "dep_id": 2, "new_chief_id": 16}]),
                                 t["employees"], t["departments"], t["pay_categories"], MGMT)
    assert res.outcomes.first().status == "ACCEPTED"
    emp = {r.eid: r for r in res.employees.collect()}
    assert 2 not in emp
    assert (emp[16].chief_id, emp[16].position_id, emp[16].salary) == (None, 1, D(30000))
    assert emp[4].chief_id == 16 and emp[5].chief_id == 16
    assert {r.dep_id: r.chief_id for r in res.departments.collect()}[2] == 16
    for succ, status in [(3, "NO_DATA_FOUND"), (99, "NO_DATA_FOUND"), (2, "ALREADY_CHIEF")]:
        one = requests.succeed_chief(_requests(spark, [{"kind": "NEW_CHIEF", "dep_id": 2, "new_chief_id": succ}]),
                                     t["employees"], t["departments"], t["pay_categories"], MGMT)
        assert one.outcomes.first().status == status


def test_transfers_and_dismissals(spark, t):
    for dep, p, status in [(2, 3, "ACCEPTED"), (2, 4, "NO_SUCH_SLOT"), (1, 2, "NO_SUCH_SLOT")]:
        res = requests.transfer(_requests(spark, [{"kind": "TRANSFER", "eid": 16, "position_id": p, "dep_id": dep}]), t["employees"], t["vacancies"])
        assert res.outcomes.first().status == status
    for gone, chiefs in [([2], {1: 1, 2: 1, 3: None}), ([1, 2], {1: None, 2: None, 3: None}), ([4], {1: 1, 2: 2, 3: None})]:
        res = requests.dismiss(_requests(spark, [{"kind": "DISMISS", "eid": e} for e in gone]), t["employees"], t["departments"])
        assert {r.dep_id: r.chief_id for r in res.departments.collect()} == chiefs


def test_salary_floor(t):
    res = cascade.raise_salary_floor(t["employees"], t["pay_categories"], D(10000))
    bands = {r.cat_name: (r.min_salary, r.max_salary) for r in res.bands.collect()}
    assert bands[SPEC] == (D(10000), D(20000)) and bands[TRAINEE] == (D(10000), D(12500))
    after = {r.eid: r.salary_after for r in res.rows.collect()}
    assert (after[3], after[4], after[5], after[16], after[6]) == (D(12500), D(10625), D(10000), D(16666), None)
    assert cascade.floor_raise_cost(res.rows, D(10000)).first().cost == D(8625)
    assert cascade.floor_top_up_cost(res.rows, D(10000)).first().cost == D(3000)
    flat = cascade.raise_salary_floor(t["employees"], t["pay_categories"], D(10000), cascade=False)
    assert cascade.floor_raise_cost(flat.rows, D(10000)).first().cost == D(5500)


def test_rescale_truncates_the_quotient(spark, t):
    changes = spark.createDataFrame([(1, SPEC, D(10000), None, datetime(2018, 5, 1))], SCHEMAS["band_changes"])
    got = {r.eid: r.salary_after for r in cascade.rescale_salaries(changes, t["pay_categories"], t["employees"]).collect()}
    assert got[3] == D(10000) and got[16] == D("16666.0000") and got[4] == D(8500)


def test_bonus(t):
    changed, _ = bonus.give_bonus(t["paychecks"], t["employees"], t["bands"], D("0.05"), SPEC, AS_OF)
    got = {r.eid: r.bonus for r in changed.collect()}
    assert got == {16: D(850), 3: None}


def test_move_batch(spark, t):
    cols = "move_id bigint, board_id bigint, cid int, x string, y string, moved_at timestamp"
    at = datetime(2018, 5, 15, 12)
    for cell, status in [(("d", "3"), "MOVED"), (("e", "5"), "CAPTURED"), (("c", "5"), "OWN_PIECE"), (("d", "4"), "OWN_PIECE")]:
        mv = spark.createDataFrame([(1, 1, 1, *cell, at)], cols)
        out, placed = moves.apply_move_batch(mv, t["placements"], t["chessmen"], datetime(2018, 5, 15), datetime(2018, 5, 16))
        assert out.first().status == status
        if status == "CAPTURED":
            assert _ids(placed, "cid") == [1, 3, 4, 5]
    mv = spark.createDataFrame([(1, 1, 9, "a", "1", at)], cols)
    assert moves.apply_move_batch(mv, t["placements"], t["chessmen"], datetime(2018, 5, 15), datetime(2018, 5, 16))[0].first().status == "UNKNOWN_PIECE"
    mv = spark.createDataFrame([(1, 1, 1, "d", "3", at), (2, 1, 3, "a", "1", at)], cols)
    out, _ = moves.apply_move_batch(mv, t["placements"], t["chessmen"], datetime(2018, 5, 15), datetime(2018, 5, 16))
    assert {r.status for r in out.collect()} == {"DUPLICATE_REQUEST"}
