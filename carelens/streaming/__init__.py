"""Structured Streaming jobs that keep clinic tables current as feed files arrive.

Each job reads a table folder as a file stream, keeps its state in the streaming
checkpoint and writes through ``foreachBatch`` sinks that replace only the table
partitions a batch touches. Every sink write is a pure function of the batch and
the stored table, so replaying a batch after a failure, or restarting from the
checkpoint, leaves the same table.
"""
