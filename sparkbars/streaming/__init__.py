"""Structured Streaming jobs for data that lands continuously.

Every job uses ``foreachBatch`` with sinks keyed by the micro-batch id: a
batch writes only its own ``batch_id`` partition, with dynamic partition
overwrite, so a batch replayed after a failure rewrites the same files and
the checkpoint makes the whole stream exactly-once.
"""
