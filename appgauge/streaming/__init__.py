"""Structured Streaming versions of the jobs.

Each job processes the data that has landed since its checkpoint and returns its table. With a trigger interval in
`every`, such as '1 minute', it keeps running instead. All micro-batch writes are idempotent, so a restarted job
neither loses nor double-counts rows.

Jobs that accept arbitrarily late data keep recent keys in Spark's RocksDB state store and reload older ones from
a table. A micro-batch therefore shuffles only the data for its own keys, and state does not grow with history.
"""
