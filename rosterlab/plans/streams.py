"""Streaming queries, one function per query, each taking (spark, base)."""

from rosterlab.streaming.moves import moves_per_board_day_stream, moves_stream
from rosterlab.streaming.payroll import payroll_stream_totals
from rosterlab.streaming.requests import hire_stream, staff_requests_stream

__all__ = [
    "hire_stream",
    "moves_per_board_day_stream",
    "moves_stream",
    "payroll_stream_totals",
    "staff_requests_stream",
]
