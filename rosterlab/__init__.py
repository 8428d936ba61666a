"""rosterlab: workforce, payroll and board-game table operators on Apache Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst can push filters into the Parquet scans, prune columns and
choose join strategies. Jobs in :mod:`rosterlab.plans` read the tables with their
declared schemas, run the operators and publish new table snapshots.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
