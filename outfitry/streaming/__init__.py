"""Streaming jobs over arriving files, with checkpointed, idempotent sinks.

Per-key state (the earliest copy of each request, the steps of each
conversation) lives in Spark's state store through streaming aggregations
in update mode, so a micro-batch only touches the keys it received. Each
micro-batch writes its rows to its own `batch_id=N` folder in overwrite
mode, so a batch retried after a failure replaces its own output instead of
adding to it. The final view over the sink keeps, per key, the row the batch
job would choose, so a stopped and restarted stream ends with the same rows
as the batch job.
"""
