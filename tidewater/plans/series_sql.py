"""Reference SQL (DuckDB dialect) for outages, levels by the minute, order periods, losses of stocks and the readings archive."""

from tidewater.plans.feeds_sql import ORDER_FIELDS

SENSOR_OUTAGES_SQL = """
WITH moments AS (SELECT DISTINCT sensor_id, ts_ms FROM water_readings),
gaps AS (SELECT *, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS next_ts FROM moments)
SELECT sensor_id, ts_ms AS last_ts, next_ts, coalesce(next_ts, (SELECT max(ts_ms) FROM moments)) - ts_ms AS silent_ms
FROM gaps WHERE silent_ms > 60000
"""

SENSOR_MINUTE_LEVELS_SQL = """
WITH levels AS (
  SELECT sensor_id, ts_ms, arg_max(vc, (arrived_at, reading_id)) AS vc
  FROM water_readings WHERE vc IS NOT NULL GROUP BY sensor_id, ts_ms
),
held AS (
  SELECT *, least(coalesce(lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms), ts_ms + 300000), ts_ms + 300000) AS until
  FROM levels
),
minutes AS (
  SELECT *, unnest(range(CAST(floor(ts_ms / 60000) AS BIGINT) * 60000, until, 60000)) AS minute_start FROM held
),
pieces AS (SELECT *, least(until, minute_start + 60000) - greatest(ts_ms, minute_start) AS ms FROM minutes)
SELECT sensor_id, minute_start, CAST(sum(ms) AS BIGINT) AS held_ms, sum(vc * ms) / sum(ms) AS mean_vc, min(vc) AS min_vc, max(vc) AS max_vc
FROM pieces GROUP BY sensor_id, minute_start
"""

ORDER_HISTORY_SQL = f"""
WITH {ORDER_FIELDS},
states AS (
  SELECT orderId, utime, arg_max({{'price': price, 'type': type}}, (arrived_at, line_id)) AS s FROM parsed GROUP BY orderId, utime
),
starts AS (
  SELECT * FROM states QUALIFY lag(s) OVER (PARTITION BY orderId ORDER BY utime) IS DISTINCT FROM s
)
SELECT orderId, utime AS valid_from, lead(utime) OVER (PARTITION BY orderId ORDER BY utime) AS valid_to, s.price AS price, s.type AS type
FROM starts
"""

STOCK_DRAWDOWNS_SQL = """
WITH ticks AS (
  SELECT *, row_number() OVER (PARTITION BY stock_name ORDER BY time, tick_id) AS i FROM stock_ticks WHERE stock_price > 0
),
peaks AS (
  SELECT *, max((stock_price, i)) OVER (PARTITION BY stock_name ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM ticks
),
deepest AS (
  SELECT stock_name, i, time AS trough_time, stock_price AS trough_price, p[1] AS peak_price, p[2] AS peak_i, (p[1] - stock_price) / p[1] AS depth
  FROM peaks WHERE stock_price < p[1]
  QUALIFY row_number() OVER (PARTITION BY stock_name ORDER BY depth DESC, i) = 1
)
SELECT d.stock_name, t.time AS peak_time, peak_price, trough_time, trough_price, depth,
       (SELECT min(time) FROM ticks r WHERE r.stock_name = d.stock_name AND r.i > d.i AND r.stock_price >= peak_price) AS recovered_time
FROM deepest d JOIN ticks t ON t.stock_name = d.stock_name AND t.i = d.peak_i
"""

READINGS_ARCHIVE_SQL = """
SELECT reading_id, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS hour_start, channel, sensor_id, ts_ms, vc, arrived_at
FROM water_readings
QUALIFY row_number() OVER (PARTITION BY channel, sensor_id, ts_ms, vc ORDER BY arrived_at, reading_id) = 1
"""
