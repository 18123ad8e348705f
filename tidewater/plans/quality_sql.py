"""Reference SQL (DuckDB dialect) for the jobs that judge raw feeds, alert episodes and price bars."""

SENSOR_DELIVERY_REPORT_SQL = """
WITH once AS (
  SELECT sensor_id, vc, count(*) - 1 AS again, epoch_us(min(arrived_at)) // 1000 - ts_ms AS lag
  FROM water_readings GROUP BY channel, sensor_id, ts_ms, vc
)
SELECT sensor_id, count(*) AS readings, CAST(sum(again) AS BIGINT) AS redelivered, count(*) - count(vc) AS no_level,
       list_sort(list(lag))[CAST((count(*) * 99 + 99) // 100 AS BIGINT)] AS p99_lag_ms, max(lag) AS max_lag_ms
FROM once GROUP BY sensor_id
"""

SENSOR_LEVEL_PEAKS_SQL = r"""
WITH fields AS (SELECT line_id, arrived_at, string_split(value, ',') AS f FROM sensor_lines),
typed AS (
  SELECT line_id, arrived_at, f[1] AS id,
         CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[2]) AS INTEGER) END AS ts,
         CASE WHEN regexp_full_match(f[3], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS vc
  FROM fields
),
seen AS (
  SELECT id, vc, CAST(ts AS BIGINT) * 1000 AS ts_ms,
         max(CAST(ts AS BIGINT) * 1000) OVER (ORDER BY arrived_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM typed WHERE ts IS NOT NULL AND vc IS NOT NULL
),
placed AS (SELECT *, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start FROM seen)
SELECT id, window_start, max(vc) AS max_vc, count(*) AS readings
FROM placed WHERE m IS NULL OR m - 20000 < window_start + 10000 GROUP BY id, window_start
"""

WORD_TOPIC_TOTALS_SQL = r"""
WITH once AS (
  SELECT DISTINCT value, string_split(value, ' ') AS f FROM wc_messages
  WHERE regexp_full_match(value, 'WC [^ ]+ [0-9]+ [0-9]+')
),
typed AS (SELECT f[2] AS word, TRY_CAST(f[3] AS BIGINT) AS frequency, TRY_CAST(f[4] AS BIGINT) AS timein FROM once)
SELECT word, count(*) AS windows, CAST(sum(frequency) AS BIGINT) AS frequency, min(timein) AS first_timein, max(timein) AS last_timein
FROM typed WHERE frequency IS NOT NULL AND timein IS NOT NULL GROUP BY word
"""

THRESHOLD_ALERT_EPISODES_SQL = """
WITH judged AS (
  SELECT reading_id, sensor_id, vc, arrived_at, vc > coalesce((
    SELECT arg_max(threshold, (received_at, threshold_id)) FROM level_thresholds t
    WHERE t.received_at < r.arrived_at AND threshold IS NOT NULL), 0) AS alert
  FROM water_readings r WHERE vc IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at, reading_id)
          - row_number() OVER (PARTITION BY sensor_id, alert ORDER BY arrived_at, reading_id) AS run
  FROM judged
)
SELECT arg_min(reading_id, (arrived_at, reading_id)) AS first_reading_id, sensor_id, min(arrived_at) AS started_at,
       max(arrived_at) AS ended_at, count(*) AS readings, max(vc) AS peak_vc
FROM numbered WHERE alert GROUP BY sensor_id, run
"""

STOCK_MINUTE_BARS_SQL = """
SELECT stock_name, time - ((time % 60000) + 60000) % 60000 AS minute_start,
       arg_min(stock_price, (time, tick_id)) AS open, max(stock_price) AS high, min(stock_price) AS low,
       arg_max(stock_price, (time, tick_id)) AS close, count(*) AS ticks
FROM stock_ticks WHERE stock_price IS NOT NULL GROUP BY ALL
"""
