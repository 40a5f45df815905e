"""Structured Streaming jobs over incoming bundle lines and lab messages.

No job sets a watermark: late or duplicate clinical messages must be handled correctly after any delay.
State is stored off-heap in RocksDB and checkpointed in the job's directory. A job restarted with the
same directory resumes from its checkpoint with exactly-once semantics.
"""
