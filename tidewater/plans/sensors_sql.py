"""Reference SQL (DuckDB dialect) for the water-reading jobs.

Each statement reads the feeds as views named after their tables and states
the job's result by brute force (one global window per running value), as an
independent check of the distributed plans in ``tidewater.plans.sensors``.
"""

# Readings with the greatest event time of strictly earlier arrivals (m) and
# their 10 s tumbling window start (ws10).
_SCANNED = """
scanned AS (
  SELECT *,
         max(ts_ms) OVER (ORDER BY arrived_at, reading_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS ws10
  FROM water_readings
)"""

BOUNDED_WATERMARK_SQL = f"""
WITH {_SCANNED}
SELECT reading_id, ts_ms, m AS max_seen_ms, m - 3000 - 1 AS watermark_ms FROM scanned
"""

SENSOR_WINDOW_TOP3_SQL = f"""
WITH {_SCANNED},
ends AS (
  SELECT vc, m, ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 + d AS window_end
  FROM scanned, (VALUES (0), (5000)) AS t(d)
  WHERE vc IS NOT NULL
),
counted AS (
  SELECT window_end, vc, count(*) AS cnt FROM ends
  WHERE m IS NULL OR m - 3000 < window_end
  GROUP BY window_end, vc
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, vc, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, vc ASC) AS rank FROM counted
) WHERE rank <= 3
"""

ALLOWED_LATENESS_SQL = f"""
WITH {_SCANNED},
classed AS (
  SELECT *, CASE WHEN m IS NULL OR m - 10000 < ws10 + 10000 THEN 'on_time'
                 WHEN m - 10000 < ws10 + 20000 THEN 'late' ELSE 'dropped' END AS status
  FROM scanned
),
on_time AS (
  SELECT sensor_id, ws10, list(ts_ms ORDER BY arrived_at, reading_id) AS members
  FROM classed WHERE status = 'on_time' GROUP BY sensor_id, ws10
),
late AS (
  SELECT sensor_id, ws10,
         row_number() OVER w AS k,
         list(ts_ms) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS so_far
  FROM classed WHERE status = 'late'
  WINDOW w AS (PARTITION BY sensor_id, ws10 ORDER BY arrived_at, reading_id)
)
SELECT sensor_id, ws10 AS window_start, 0 AS firing_no, members FROM on_time
UNION ALL
SELECT l.sensor_id, l.ws10, CAST(l.k AS INTEGER), list_concat(coalesce(o.members, []), l.so_far)
FROM late l LEFT JOIN on_time o USING (sensor_id, ws10)
"""

KEYED_RUNNING_SUM_SQL = """
SELECT reading_id, sensor_id,
       first_value(ts_ms) OVER (PARTITION BY sensor_id ORDER BY arrived_at, reading_id) AS ts_ms,
       CAST(sum(coalesce(vc, 0)) OVER (PARTITION BY sensor_id ORDER BY arrived_at, reading_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM water_readings
"""

PROCESSING_TIMER_SQL = """
SELECT sensor_id, (epoch_us(arrived_at) // 1000) + 5000 AS fire_ms, count(*) AS registrations
FROM water_readings GROUP BY ALL
"""

EVENT_TIMER_SQL = """
WITH seqd AS (
  SELECT *, row_number() OVER (ORDER BY arrived_at, reading_id) AS seq,
         max(ts_ms) OVER (ORDER BY arrived_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mi
  FROM water_readings
),
timers AS (
  SELECT sensor_id, ts_ms + 5000 AS timer_ms, count(*) AS registrations, min(seq) AS first_seq
  FROM seqd GROUP BY ALL
)
SELECT t.sensor_id, t.timer_ms, t.registrations,
       (SELECT min(s.mi) FROM seqd s WHERE s.seq >= t.first_seq AND s.mi - 10000 - 1 >= t.timer_ms)
         - 10000 - 1 AS fire_watermark
FROM timers t
"""

_INTERVAL_CLASSED = """
scanned AS (
  SELECT *,
         max(CASE WHEN channel = 1 THEN ts_ms END) OVER w AS ml,
         max(CASE WHEN channel = 2 THEN ts_ms END) OVER w AS mr
  FROM water_readings
  WINDOW w AS (ORDER BY arrived_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
classed AS (
  SELECT *, coalesce(ml IS NOT NULL AND mr IS NOT NULL AND ts_ms < least(ml, mr) - 10000 - 1, false) AS late
  FROM scanned
)"""

INTERVAL_JOIN_SENSORS_SQL = f"""
WITH {_INTERVAL_CLASSED}
SELECT l.reading_id AS left_id, r.reading_id AS right_id, l.sensor_id,
       l.ts_ms AS left_ts, r.ts_ms AS right_ts, greatest(l.ts_ms, r.ts_ms) AS max_ts
FROM classed l JOIN classed r
  ON l.sensor_id = r.sensor_id AND r.ts_ms BETWEEN l.ts_ms AND l.ts_ms + 10000
WHERE l.channel = 1 AND r.channel = 2 AND NOT l.late AND NOT r.late
"""

INTERVAL_JOIN_LATE_LEFT_SQL = f"""
WITH {_INTERVAL_CLASSED}
SELECT reading_id, sensor_id, ts_ms FROM classed WHERE channel = 1 AND late
"""

THRESHOLD_ALERTS_SQL = """
SELECT w.reading_id, w.sensor_id, w.vc,
       coalesce((SELECT t.threshold FROM level_thresholds t
                 WHERE t.threshold IS NOT NULL AND t.received_at < w.arrived_at
                 ORDER BY t.received_at DESC, t.threshold_id DESC LIMIT 1), 0) AS threshold
FROM water_readings w
WHERE w.vc IS NOT NULL
  AND w.vc > coalesce((SELECT t.threshold FROM level_thresholds t
                       WHERE t.threshold IS NOT NULL AND t.received_at < w.arrived_at
                       ORDER BY t.received_at DESC, t.threshold_id DESC LIMIT 1), 0)
"""

SIDE_OUTPUT_ROUTES_SQL = """
SELECT reading_id, vc, CASE vc % 3 WHEN 1 THEN 'fp' WHEN 2 THEN 'sp' ELSE 'main' END AS route
FROM water_readings
"""

PARTITION_BY_KEY_SQL = """
SELECT reading_id, channel, sensor_id, ts_ms, vc, arrived_at FROM water_readings
"""

SENSOR_TIME_RESCALE_SQL = """
SELECT reading_id, sensor_id, vc, ts_ms, (ts_ms - ((ts_ms % 1000) + 1000) % 1000) // 1000 AS ts_s,
       epoch_ms(ts_ms) AS event_time
FROM water_readings
"""

DATETIME_COLUMNS_SQL = """
SELECT reading_id, epoch_ms(ts_ms) AS event_time,
       strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') AS event_text,
       (epoch_us(arrived_at) // 1000) AS arrival_ms,
       (epoch_us(arrived_at) // 1000) - ts_ms AS lag_ms,
       strftime(epoch_ms((epoch_us(arrived_at) // 1000)), '%Y-%m-%d %H:%M') AS arrival_minute
FROM water_readings
"""

NUMERIC_COLUMNS_SQL = """
SELECT reading_id,
       (ts_ms - ((ts_ms % 1000) + 1000) % 1000) // 1000 AS ts_s,
       ((ts_ms - ((ts_ms % 1000) + 1000) % 1000) // 1000) * 1000 AS ts_back_ms,
       vc % 3 AS vc_mod_3,
       coalesce(vc, 0) AS vc_or_zero,
       CASE WHEN vc IS NOT NULL THEN least(vc, 100) END AS vc_capped,
       CAST(trunc(vc / 10) AS INTEGER) AS level_band
FROM water_readings
"""

COLLECTION_COLUMNS_SQL = """
WITH b AS (SELECT *, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start FROM water_readings),
lists AS (
  SELECT sensor_id, window_start,
         coalesce(list(vc ORDER BY arrived_at, reading_id) FILTER (WHERE vc IS NOT NULL), []) AS vcs
  FROM b GROUP BY ALL
),
counts AS (
  SELECT sensor_id, window_start, map_from_entries(list(struct_pack(k := vc, v := n) ORDER BY vc)) AS vc_counts
  FROM (SELECT sensor_id, window_start, vc, count(*) AS n FROM b WHERE vc IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT l.sensor_id, l.window_start, vcs, list_sort(vcs, 'DESC') AS sorted_desc,
       list_sort(vcs, 'DESC')[1] AS top, CAST(len(vcs) AS INTEGER) AS n,
       '[' || array_to_string(vcs, ', ') || ']' AS rendered,
       coalesce(c.vc_counts, MAP {}) AS vc_counts
FROM lists l LEFT JOIN counts c USING (sensor_id, window_start)
"""

ITERATE_UNTIL_ZERO_SQL = """
WITH RECURSIVE loop(reading_id, start_value, v, rounds) AS (
  SELECT reading_id, vc, vc - 1, 1 FROM water_readings WHERE vc IS NOT NULL
  UNION ALL
  SELECT reading_id, start_value, v - 1, rounds + 1 FROM loop WHERE v > 0
)
SELECT reading_id, start_value, v AS result, rounds FROM loop WHERE v <= 0
"""

_PROCESSING_WINDOWS = """
w AS (
  SELECT *, (epoch_us(arrived_at) // 1000) - (((epoch_us(arrived_at) // 1000) % 10000) + 10000) % 10000 AS window_start
  FROM water_readings
)"""

TUMBLING_LEVEL_SUM_TEXT_SQL = f"""
WITH {_PROCESSING_WINDOWS}
SELECT sensor_id, window_start, CAST(coalesce(sum(vc), 0) AS BIGINT)::VARCHAR AS vc_sum FROM w GROUP BY ALL
"""

TUMBLING_COLLECT_READINGS_SQL = f"""
WITH {_PROCESSING_WINDOWS}
SELECT sensor_id, window_start, count(*) AS n,
       string_agg(sensor_id || '-' || coalesce(vc::VARCHAR, 'null') || '    ', '' ORDER BY arrived_at, reading_id)
         AS elements
FROM w GROUP BY sensor_id, window_start
"""

TUMBLING_AGGREGATE_FINISH_SQL = f"""
WITH {_PROCESSING_WINDOWS}
SELECT sensor_id, window_start, window_start + 10000 AS window_end,
       CAST(coalesce(sum(vc), 0) AS BIGINT)::VARCHAR AS vc_sum,
       strftime(epoch_ms(window_start + 10000), '%Y-%m-%d %H:%M:%S') AS fired_at
FROM w GROUP BY sensor_id, window_start
"""
