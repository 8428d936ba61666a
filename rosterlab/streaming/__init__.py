"""Structured Streaming versions of the intake and aggregation jobs.

Streams read the stored tables as file streams with their declared schemas.
Repeated rows are removed by ``dropDuplicates`` on the row key plus the event
time under a watermark, so the deduplication state only covers the allowed
lateness. Sinks write each micro-batch into a ``batch_id=<n>`` partition with
dynamic partition overwrite: a batch replayed after a failure replaces its own
output instead of adding to it, and the checkpoint makes a restart continue
where the stream stopped.
"""
