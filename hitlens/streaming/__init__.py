"""Structured Streaming jobs over log files and geo answers as they arrive.

Every job writes through ``foreachBatch`` into folders keyed by the micro-batch id (see
``hitlens.sources.versioned``): a batch replayed after a restart overwrites its own folder or
finds its version committed, so results are exactly once even though ``foreachBatch`` itself is
at-least-once. Progress and aggregation state live in the query's checkpoint location.
"""
