"""Runnable queries and jobs.

Each function here takes a session and the folder holding the tables
(``<base>/<table>.parquet``), reads what it needs with the declared schemas and
returns a DataFrame. Jobs that change tables also publish new snapshots under the
output folder given by :func:`rosterlab.plans.output.output_root`.
"""
