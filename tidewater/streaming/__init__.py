"""Streaming forms of the jobs: landed-file sources, keyed state, checkpointed sinks."""
