"""Read-only reports and analyses over the stored tables, one function per query."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators import approx as A
from rosterlab.operators import audit as K
from rosterlab.operators import bands as B
from rosterlab.operators import chain as Ch
from rosterlab.operators import grid as G
from rosterlab.operators import pay_review as Pr
from rosterlab.operators import payroll as P
from rosterlab.operators import rebalance as Rb
from rosterlab.operators import reports as R
from rosterlab.operators import staffing as S
from rosterlab.sources.schemas import WORKFORCE_TABLES
from rosterlab.sources.tables import load_table, load_tables

AS_OF = date(2026, 12, 15)


def _bands(spark: SparkSession, base: str) -> DataFrame:
    return B.position_bands(load_table(spark, base, "positions"), load_table(spark, base, "pay_categories"))


def position_bands(spark: SparkSession, base: str) -> DataFrame:
    return _bands(spark, base)


def band_check(spark: SparkSession, base: str) -> DataFrame:
    return B.band_check(load_table(spark, base, "employees"), _bands(spark, base))


def list_positions(spark: SparkSession, base: str) -> DataFrame:
    return R.list_positions(load_table(spark, base, "positions"))


def list_departments(spark: SparkSession, base: str) -> DataFrame:
    return R.list_departments(load_table(spark, base, "departments"))


def vacancy_count(spark: SparkSession, base: str) -> DataFrame:
    return S.vacancy_count(load_table(spark, base, "vacancies"), load_table(spark, base, "employees"))


def open_positions(spark: SparkSession, base: str) -> DataFrame:
    return S.open_positions(
        _bands(spark, base), load_table(spark, base, "vacancies"), load_table(spark, base, "employees")
    )


def department_headcount(spark: SparkSession, base: str) -> DataFrame:
    return S.department_headcount(
        load_table(spark, base, "departments"),
        load_table(spark, base, "employees"),
        load_table(spark, base, "vacancies"),
    )


def departments_by_staffing(spark: SparkSession, base: str) -> DataFrame:
    return S.departments_by_staffing(
        load_table(spark, base, "departments"),
        load_table(spark, base, "vacancies"),
        load_table(spark, base, "employees"),
    )


def employees_in_category(spark: SparkSession, base: str, cat: str = "Specialist") -> DataFrame:
    return R.employees_in_category(load_table(spark, base, "employees"), _bands(spark, base), cat)


def department_roster(spark: SparkSession, base: str, dep_name: str = "Human Resources") -> DataFrame:
    return R.department_roster(
        load_table(spark, base, "employees"), load_table(spark, base, "departments"), dep_name
    )


def employees_without_bonus(spark: SparkSession, base: str) -> DataFrame:
    return R.employees_without_bonus(load_table(spark, base, "employees"), load_table(spark, base, "positions"))


def employees_on_office_street(spark: SparkSession, base: str) -> DataFrame:
    return R.employees_on_office_street(
        load_table(spark, base, "employees"), load_table(spark, base, "departments")
    )


def employees_with_diploma(spark: SparkSession, base: str) -> DataFrame:
    return R.employees_with_diploma(load_table(spark, base, "employees"))


def chief_consistency(spark: SparkSession, base: str) -> DataFrame:
    return R.chief_consistency(load_table(spark, base, "employees"), load_table(spark, base, "departments"))


def span_of_control(spark: SparkSession, base: str) -> DataFrame:
    return R.span_of_control(load_table(spark, base, "employees"))


def hires_by_month(spark: SparkSession, base: str) -> DataFrame:
    return R.hires_by_month(load_table(spark, base, "employees"))


def payroll_by_month(spark: SparkSession, base: str) -> DataFrame:
    return P.payroll_by_month(load_table(spark, base, "paychecks"))


def department_payroll_month(spark: SparkSession, base: str) -> DataFrame:
    return P.department_payroll_month(load_table(spark, base, "paychecks"), load_table(spark, base, "employees"))


def category_pay_summary(spark: SparkSession, base: str) -> DataFrame:
    return P.category_pay_summary(load_table(spark, base, "employees"), _bands(spark, base))


def salary_changes(spark: SparkSession, base: str) -> DataFrame:
    return P.salary_changes(load_table(spark, base, "paychecks"))


def paycheck_gaps(spark: SparkSession, base: str) -> DataFrame:
    return P.paycheck_gaps(load_table(spark, base, "paychecks"))


def back_pay_due(spark: SparkSession, base: str) -> DataFrame:
    return Pr.back_pay_due(
        load_table(spark, base, "paychecks"),
        load_table(spark, base, "employees"),
        _bands(spark, base),
        load_table(spark, base, "band_changes"),
    )


def payroll_reconciliation(spark: SparkSession, base: str, as_of: date = AS_OF) -> DataFrame:
    return Pr.payroll_reconciliation(load_table(spark, base, "paychecks"), load_table(spark, base, "employees"), as_of)


def rebalance_staff(spark: SparkSession, base: str) -> DataFrame:
    return Rb.rebalance_staff(
        load_table(spark, base, "vacancies"), load_table(spark, base, "employees"), load_table(spark, base, "departments")
    )


def last_paycheck(spark: SparkSession, base: str) -> DataFrame:
    return P.last_paycheck(load_table(spark, base, "paychecks"))


def approx_salary_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_salary_quantiles(load_table(spark, base, "employees"), _bands(spark, base))


def approx_department_median_salary(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_department_median_salary(load_table(spark, base, "employees"))


def approx_paid_employees_by_month(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_paid_employees_by_month(load_table(spark, base, "paychecks"))


def approx_active_boards_by_day(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_active_boards_by_day(load_table(spark, base, "moves"))


def approx_heavy_boards(spark: SparkSession, base: str) -> DataFrame:
    return A.heavy_boards(load_table(spark, base, "moves"))


def _workforce(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return load_tables(spark, base, WORKFORCE_TABLES)


def audit_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    return K.audit_primary_keys(_workforce(spark, base))


def audit_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return K.audit_foreign_keys(_workforce(spark, base))


def audit_not_null(spark: SparkSession, base: str) -> DataFrame:
    return K.audit_not_null(_workforce(spark, base))


def audit_checks(spark: SparkSession, base: str, as_of: date = AS_OF) -> DataFrame:
    return K.audit_checks(_workforce(spark, base), as_of)


def audit_lengths(spark: SparkSession, base: str) -> DataFrame:
    return K.audit_lengths(_workforce(spark, base))


def diagonal_targets(spark: SparkSession, base: str) -> DataFrame:
    return G.diagonal_targets(load_table(spark, base, "placements"), load_table(spark, base, "chessmen"))


def pawn_targets(spark: SparkSession, base: str) -> DataFrame:
    return G.diagonal_targets(
        load_table(spark, base, "placements"), load_table(spark, base, "chessmen"), source_type="pawn"
    )


def attacked_pieces(spark: SparkSession, base: str) -> DataFrame:
    return G.attacked_pieces(load_table(spark, base, "placements"), load_table(spark, base, "chessmen"))


def board_collisions(spark: SparkSession, base: str) -> DataFrame:
    return G.board_collisions(load_table(spark, base, "placements"))


def moves_per_board_day(spark: SparkSession, base: str) -> DataFrame:
    return G.moves_per_board_day(load_table(spark, base, "moves"))


def piece_activity(spark: SparkSession, base: str) -> DataFrame:
    return G.piece_activity(load_table(spark, base, "moves"), load_table(spark, base, "chessmen"))


def last_cell_per_piece(spark: SparkSession, base: str) -> DataFrame:
    return G.last_cell_per_piece(load_table(spark, base, "moves"))


def reporting_chain(spark: SparkSession, base: str) -> DataFrame:
    return Ch.reporting_chain(load_table(spark, base, "employees"))
