"""Table operators: pure functions from DataFrames to DataFrames.

Operators never collect rows, read the clock or write; parameters such as the
current day are explicit arguments. Jobs in :mod:`rosterlab.plans` load the
tables and publish what the operators return.
"""
