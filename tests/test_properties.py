"""Properties over the recorded tables: partition independence, accounting, consistency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tidewater.plans import keyed_time, orders, sensors, text_jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("job", [sensors.keyed_running_sum, sensors.sensor_window_top3, text_jobs.first_seen_flags,
                                 orders.order_type_count_changes, sensors.interval_join_late_left])
def test_results_do_not_depend_on_partitioning(spark, job):
    folder = data_dir("sf0.01")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "5", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(spark_rows(job(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("name", FOLDERS)
def test_report_and_late_rows_account_for_every_line(spark, name):
    folder = data_dir(name)
    members = keyed_time.keyed_time_window_report(spark, folder).agg(F.sum(F.size("members"))).first()[0]
    late = keyed_time.keyed_time_late_rows(spark, folder).count()
    lines = spark.read.parquet(f"{folder}/keyed_time_lines.parquet").count()
    assert members + late == lines


@pytest.mark.parametrize("name", FOLDERS)
def test_last_running_sum_equals_the_grouped_sum(spark, name):
    folder = data_dir(name)
    sums = sensors.keyed_running_sum(spark, folder)
    last = sums.groupBy("sensor_id").agg(F.max("vc_sum").alias("last"))
    readings = sensors.readings(spark, folder)
    totals = readings.groupBy("sensor_id").agg(F.coalesce(F.sum("vc"), F.lit(0)).cast("bigint").alias("total"))
    assert last.join(totals, "sensor_id").where(F.col("last") != F.col("total")).count() == 0


@pytest.mark.parametrize("name", FOLDERS)
def test_retraction_deltas_add_up_to_the_counts(spark, name):
    folder = data_dir(name)
    deltas = orders.order_type_count_changes(spark, folder).groupBy("type").agg(
        F.sum("delta").cast("bigint").alias("order_count")
    ).where(F.col("order_count") != 0)
    assert spark_rows(deltas) == spark_rows(orders.order_type_counts(spark, folder))


@pytest.mark.parametrize("name", FOLDERS)
def test_routes_partition_the_readings(spark, name):
    folder = data_dir(name)
    routes = sensors.side_output_routes(spark, folder)
    parts = sensors.split_routes(routes)
    assert sum(df.count() for df in parts.values()) == routes.count() == sensors.readings(spark, folder).count()
