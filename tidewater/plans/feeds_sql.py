"""Reference SQL (DuckDB dialect) for the ingest, order, label, score, message, keyed-time and stock jobs."""

ORDER_FIELDS = """
parsed AS (
  SELECT line_id, arrived_at, f[1] AS orderId, CAST(trim(f[2]) AS BIGINT) AS price,
         CAST(trim(f[3]) AS BIGINT) AS type, CAST(trim(f[4]) AS BIGINT) AS utime
  FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM order_lines)
)"""

ORDER_INGEST_SQL = f"WITH {ORDER_FIELDS} SELECT line_id, orderId, price, type, utime FROM parsed"

ORDER_LATEST_VERSIONS_SQL = f"""
WITH {ORDER_FIELDS}
SELECT orderId, price, type, utime, line_id FROM (
  SELECT *, row_number() OVER (PARTITION BY orderId ORDER BY utime DESC, arrived_at DESC, line_id DESC) AS r
  FROM parsed
) WHERE r = 1
"""

DISTINCT_ORDERS_PER_LATEST_TYPE_SQL = f"""
WITH {ORDER_FIELDS},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY orderId ORDER BY utime DESC, arrived_at DESC, line_id DESC) AS r
    FROM parsed
  ) WHERE r = 1
)
SELECT type, count(DISTINCT orderId) AS order_count FROM latest GROUP BY type
"""

ORDER_TYPE_COUNT_CHANGES_SQL = f"""
WITH {ORDER_FIELDS},
marked AS (
  SELECT *, coalesce(utime >= max(utime) OVER w1, true) AS replacing FROM parsed
  WINDOW w1 AS (PARTITION BY orderId ORDER BY arrived_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
prev AS (
  SELECT *, last_value(CASE WHEN replacing THEN type END IGNORE NULLS) OVER (
              PARTITION BY orderId ORDER BY arrived_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS prev_type
  FROM marked
)
SELECT line_id, type, 1 AS delta FROM prev WHERE replacing AND (prev_type IS NULL OR prev_type <> type)
UNION ALL
SELECT line_id, prev_type AS type, -1 AS delta FROM prev WHERE replacing AND prev_type <> type
"""

KEYED_TIME_INGEST_SQL = """
SELECT line_id,
       CASE WHEN ok THEN f[1] ELSE '' END AS key,
       CASE WHEN ok THEN epoch_ms(strptime(f[2], '%Y-%m-%d %H:%M:%S')) ELSE 0 END AS ts_ms
FROM (
  SELECT *, coalesce(regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS ok
  FROM (SELECT *, string_split(value, ',') AS f FROM keyed_time_lines)
)
"""

_KEYED_TIME_CLASSED = f"""
parsed AS ({KEYED_TIME_INGEST_SQL.replace("SELECT line_id,", "SELECT line_id, arrived_at,", 1)}),
scanned AS (
  SELECT *, max(ts_ms) OVER w AS m,
         max(ts_ms) OVER (ORDER BY arrived_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mi,
         ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start
  FROM parsed
  WINDOW w AS (ORDER BY arrived_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
classed AS (
  SELECT *, window_start + 10000 AS window_end, coalesce(m - 60000 >= window_start + 10000, false) AS late
  FROM scanned
)"""

KEYED_TIME_WINDOW_REPORT_SQL = f"""
WITH {_KEYED_TIME_CLASSED},
report AS (
  SELECT key, window_start, window_end, count(*) AS cnt, list(ts_ms ORDER BY arrived_at, line_id) AS members
  FROM classed WHERE NOT late GROUP BY key, window_start, window_end
)
SELECT r.*, (SELECT min(mi) FROM classed c WHERE c.mi - 60000 >= r.window_end) - 60000 - 1 AS firing_watermark
FROM report r
"""

KEYED_TIME_LATE_ROWS_SQL = f"""
WITH {_KEYED_TIME_CLASSED}
SELECT line_id, key, ts_ms, window_end FROM classed WHERE late
"""

KEYED_LABEL_JOIN_SQL = """
SELECT l.label_id AS left_id, r.label_id AS right_id, l.key, l.label AS left_label, r.label AS right_label
FROM keyed_labels l JOIN keyed_labels r ON l.key = r.key
WHERE l.side = 'left' AND r.side = 'right'
"""

MERGE_STREAMS_SQL = """
SELECT label_id, side, key, label FROM keyed_labels WHERE side IN ('left', 'right')
"""

PARTITION_CUSTOM_SQL = "SELECT label_id, key, CAST(key % 2 AS INTEGER) AS partition_no FROM keyed_labels"

WEIGHTED_AVERAGE_SQL = """
SELECT CASE WHEN sum(weight) <> 0 THEN CAST(sum(CAST(score AS BIGINT) * weight) AS DOUBLE) / sum(weight) END
       AS result
FROM weighted_scores WHERE score IS NOT NULL AND weight IS NOT NULL
"""

KAFKA_SOURCE_READ_SQL = "SELECT DISTINCT kafka_partition, kafka_offset, value FROM wc_messages"

RISING_PRICE_ALERTS_INTENDED_SQL = """
WITH t AS (
  SELECT *, lag(stock_price) OVER (PARTITION BY stock_name ORDER BY time, tick_id) AS prev
  FROM stock_ticks WHERE stock_price IS NOT NULL
),
f AS (SELECT *, prev IS NOT NULL AND stock_price < prev AS fall FROM t)
SELECT DISTINCT a.stock_name, a.time + 5000 AS fire_time
FROM f a
WHERE a.prev IS NOT NULL AND NOT a.fall
  AND NOT EXISTS (SELECT 1 FROM f b WHERE b.stock_name = a.stock_name AND b.fall
                  AND b.time > a.time AND b.time <= a.time + 5000)
"""
