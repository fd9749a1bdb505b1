"""Streaming jobs that update tables incrementally as files arrive in ``<source>/<table>.parquet``.

Each takes a session, a source and a ``target`` store, processes the available data, and returns the
updated table. Rerunning with the same target resumes from the checkpoint. Late data is always
accepted, so there are no watermarks. Running aggregates are kept on disk in the RocksDB state store,
and jobs that need exactly-once processing record processed message ids in the target store.
"""
