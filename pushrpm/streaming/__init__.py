"""Structured Streaming versions of the reports.

Streams read a feed folder as new files arrive, in any order and batching,
late rows included. Running aggregates live in the state store; progress and
state are kept under a checkpoint folder, so a restarted query neither loses
nor counts a row twice.

Results go to a change-log table: each micro-batch writes the groups it
changed into its own ``batch_id`` partition, and a replayed batch rewrites
the same partition. The current result is the latest version of each key
(:func:`pushrpm.streaming.sinks.latest_by_key`).
"""
