"""Streaming forms of the jobs: watermarks, per-key state, checkpointed sinks."""
