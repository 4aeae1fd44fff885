"""Structured Streaming jobs that keep the layers and reports current as files arrive.

Every job reads new files once each, in landing order (one file per trigger by default),
records its progress in a checkpoint folder and writes through exactly-once sinks: either
Spark's file sink, or ``foreachBatch`` writing into folders keyed by batch id, so that a
batch replayed after a failure overwrites its own output instead of adding to it.
"""
