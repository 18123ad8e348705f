"""Keyed event-time timers on a stream (``transformWithStateInPandas``).

Each reading registers a timer for its sensor at ``ts + after``; a timer time
registered several times is one timer with a registration count.  Spark fires
a timer once the stream's watermark reaches it and reports the watermark of
that micro-batch.  Readings behind the watermark are dropped by Spark before
they can register, and timers still pending when the input stops fire only
when the watermark moves past them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

TIMER_OUTPUT = "sensor_id string, timer_ms bigint, registrations bigint, fire_watermark bigint"


class ReadingTimers(StatefulProcessor):
    def __init__(self, after_ms: int) -> None:
        self.after_ms = after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.registrations = handle.getMapState("registrations", "timer_ms bigint", "n bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        times = pd.concat([pdf["ts_ms"] for pdf in rows], ignore_index=True) + self.after_ms
        for timer, n in times.value_counts().items():
            timer = int(timer)
            before = self.registrations.getValue((timer,)) if self.registrations.containsKey((timer,)) else None
            self.registrations.updateValue((timer,), ((before[0] if before else 0) + int(n),))
            if before is None:
                self.handle.registerTimer(timer)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        timer = expiredTimerInfo.getExpiryTimeInMs()
        count = self.registrations.getValue((timer,))
        self.registrations.removeKey((timer,))
        yield pd.DataFrame(
            {
                "sensor_id": [key[0]],
                "timer_ms": [timer],
                "registrations": [count[0] if count else 0],
                "fire_watermark": [timerValues.getCurrentWatermarkInMs()],
            }
        )

    def close(self) -> None:
        pass


def event_timer_stream(readings: DataFrame, delay: str = "10 seconds", after_ms: int = 5000) -> DataFrame:
    """Timer firings per sensor from a stream of readings with a bounded-disorder watermark."""
    timed = readings.select("sensor_id", "ts_ms", F.timestamp_millis("ts_ms").alias("event_time")).withWatermark(
        "event_time", delay
    )
    return timed.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=ReadingTimers(after_ms),
        outputStructType=TIMER_OUTPUT,
        outputMode="Append",
        timeMode="EventTime",
    )
