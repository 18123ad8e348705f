"""tidewater: stream-processing jobs for sensor, text, order and tick feeds, built on Spark.

Every job is a ``DataFrame -> DataFrame`` composition.  Batch forms replay a
recorded feed in its arrival order and are deterministic; streaming forms run
the same logic incrementally with checkpointed state.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
