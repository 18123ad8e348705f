"""Declared schemas of the recorded feeds and a reader that applies them.

Schemas are fixed, never inferred: a feed whose files drift from the declared
types fails at read time instead of silently changing a job's meaning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "water_readings": (
        "reading_id bigint, channel int, sensor_id string, ts_ms bigint, vc int, arrived_at timestamp"
    ),
    "sensor_lines": "line_id bigint, arrived_at timestamp, value string",
    "text_lines": (
        "line_id bigint, channel int, source_file string, line_no int, arrived_at timestamp, value string"
    ),
    "order_lines": "line_id bigint, arrived_at timestamp, value string",
    "keyed_time_lines": "line_id bigint, arrived_at timestamp, value string",
    "stock_ticks": "tick_id bigint, stock_name string, stock_price bigint, time bigint",
    "level_thresholds": "threshold_id bigint, received_at timestamp, threshold int",
    "wc_messages": (
        "kafka_partition int, kafka_offset bigint, msg_timestamp timestamp, msg_key string, value string"
    ),
    "weighted_scores": "score_id bigint, score int, weight int",
    "keyed_labels": "label_id bigint, side string, key int, label string, arrived_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
