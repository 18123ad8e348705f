"""Small feed tables written with the declared schemas, for tests that build their own input."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from tidewater.sources.tables import SCHEMAS, table_path

BASE = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
BASE_MS = int(BASE.timestamp() * 1000)


def at(seconds: float) -> dt.datetime:
    """An arrival time ``seconds`` after the base instant (a multiple of every window size used)."""
    return BASE + dt.timedelta(seconds=seconds)


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    folder = tempfile.mkdtemp(prefix="tidewater-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
    return folder


def text_lines(values: list[str], seconds: list[float] | None = None, channels: list[int] | None = None) -> list[tuple]:
    seconds = seconds or [float(i) for i in range(len(values))]
    channels = channels or [1] * len(values)
    return [
        (i + 1, channels[i], "feed.txt", i + 1, at(seconds[i]), v) for i, v in enumerate(values)
    ]
