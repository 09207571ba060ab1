"""Structured Streaming versions of the load and of the live monitors.

Every stream is ``readStream`` -> ``writeStream.foreachBatch`` with a
checkpoint location, so Spark records which input each micro-batch covered
and replays an unfinished batch after a restart with the same batch id.
The batch functions write warehouse tables idempotently (keyed appends,
whole-version or whole-partition overwrites), which makes the output
exactly-once although the callback itself may run twice.

There is no watermark on these streams: lateness is unlimited, and late
rows must still update old hours, latest states and alert sets. The state
lives in tables, not in the streaming state store, so it is bounded by the
tables' own size and survives a change of query plan.
"""
