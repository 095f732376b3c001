"""Structured Streaming jobs that keep live tables up to date between nightly runs.

Rows can arrive days late and must not be dropped, so the jobs use no watermarks. Per-order and
per-event state would grow without bound in a state store, so it is kept in warehouse tables,
where each micro-batch reads only the affected partitions. Every write records its batch ID,
which makes it idempotent when Spark replays a batch after a restart.
"""
