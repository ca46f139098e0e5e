"""Structured Streaming jobs over landing folders of stored inputs.

Each stream reads Parquet files as they land, in arrival order, and handles
every micro-batch with ``foreachBatch``.  Writes are keyed by the batch id or
reconciled by a latest-wins upsert, so a batch replayed after a restart
rewrites exactly what it wrote before: nothing is lost or applied twice.
"""
