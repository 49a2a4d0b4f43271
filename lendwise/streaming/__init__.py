"""Structured Streaming jobs over landed application and ticker-list files.

Each job reads a folder of landed files as a stream with a declared
schema, keeps its progress (and any operator state) in a checkpoint
folder, and writes through an exactly-once sink: Spark's file sink for
appends, or a ``foreachBatch`` writer whose output for micro-batch *n* is
keyed by *n*, so a batch replayed after a failure overwrites itself
instead of adding twice.  Stopping a job and starting it again with the
same checkpoint resumes where it stopped.
"""
