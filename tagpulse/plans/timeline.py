"""Jobs over mention times: windows, hours, velocity and message rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import temporal as T
from tagpulse.plans.load import POSTS_SQL, mention_rows, raw_messages, watch


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.window_counts(mention_rows(spark, data_dir))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hourly_counts(mention_rows(spark, data_dir))


def hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hour_totals(T.hourly_counts(mention_rows(spark, data_dir)))


def hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hour_profile(hour_totals(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.peak_hours(hour_profile(spark, data_dir))


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per second in the latest thirteen 5-second intervals of broker time."""
    return T.ingest_rate(raw_messages(spark, data_dir).select("timestamp"))


def velocity_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.velocity_previous(window_counts(spark, data_dir))


def velocity_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.velocity_anchored(window_counts(spark, data_dir))


def fastest_rising(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.fastest_rising(velocity_previous(spark, data_dir))


def velocity_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.velocity_direction(fastest_rising(spark, data_dir))


def watchlist_series(spark: SparkSession, data_dir: str, list_name: str = "dashboard") -> DataFrame:
    return T.watchlist_series(mention_rows(spark, data_dir), watch(spark, data_dir, list_name))


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows in which a tag is mentioned far more than on average over the day before."""
    return T.tag_bursts(T.window_counts(mention_rows(spark, data_dir)))


def tag_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag's likely mentions in the hour after the newest one."""
    return T.forecast_counts(mention_rows(spark, data_dir))


# Reference SQL for the jobs above (DuckDB over the same tables).
_WINDOWS = """
, windows AS (
  SELECT word, make_timestamp((epoch_us(event_time) // 30000000 - i) * 30000000) AS window_start,
         CAST(count(*) AS BIGINT) AS window_count
  FROM mentions, range(2) r(i) WHERE event_time IS NOT NULL GROUP BY 1, 2
), velocity AS (
  SELECT word, window_start, window_count AS current,
         CAST(coalesce(lag(window_count) OVER (PARTITION BY word ORDER BY window_start), 0) AS BIGINT) AS previous
  FROM windows
), rated AS (
  SELECT *, CASE WHEN previous > 0 THEN round((current - previous) * 100.0 / previous, 1)
                 WHEN current > 0 THEN 100.0 ELSE 0.0 END AS pct_change
  FROM velocity
), newest AS (
  SELECT * FROM rated QUALIFY row_number() OVER (PARTITION BY word ORDER BY window_start DESC) = 1
), rising AS (
  SELECT CAST(row_number() OVER (ORDER BY pct_change DESC, current DESC, word) AS INTEGER) AS position,
         word, window_start, current, previous, pct_change
  FROM newest ORDER BY pct_change DESC, current DESC, word LIMIT 10
)
"""

WINDOW_COUNTS_SQL = POSTS_SQL + _WINDOWS + """
SELECT word, window_start, window_start + INTERVAL 60 SECOND AS window_end, window_count FROM windows
"""

_HOURS = """
, hourly AS (
  SELECT CAST(hour(event_time) AS INTEGER) AS hour, word, CAST(count(*) AS BIGINT) AS "count"
  FROM mentions WHERE event_time IS NOT NULL GROUP BY 1, 2
), totals AS (SELECT hour, CAST(sum("count") AS BIGINT) AS total FROM hourly GROUP BY hour)
, profile AS (
  SELECT CAST(h.range AS INTEGER) AS hour, CAST(coalesce(t.total, 0) AS BIGINT) AS total
  FROM range(24) h LEFT JOIN totals t ON t.hour = h.range
)
"""

HOURLY_COUNTS_SQL = POSTS_SQL + _HOURS + 'SELECT hour, word, "count" FROM hourly'

HOUR_TOTALS_SQL = POSTS_SQL + _HOURS + "SELECT hour, total FROM totals"

HOUR_PROFILE_SQL = POSTS_SQL + _HOURS + "SELECT hour, total FROM profile"

PEAK_HOURS_SQL = POSTS_SQL + _HOURS + """
SELECT CAST(arg_min(hour, (total * -1, hour)) AS INTEGER) AS peak_hour, max(total) AS peak_count,
       list(total ORDER BY hour) AS hour_chart
FROM profile HAVING max(total) > 0
"""

INGEST_RATE_SQL = """
WITH t AS (SELECT epoch_us("timestamp") AS us FROM post_messages),
last AS (SELECT (max(us) // 5000000) * 5000000 AS s FROM t),
grid AS (SELECT s - 5000000 * (12 - i) AS start FROM last, range(13) r(i))
SELECT make_timestamp(g.start) AS window_start,
       CAST(count(t.us) AS BIGINT) AS records, count(t.us) / 5.0 AS per_second
FROM grid g LEFT JOIN t ON t.us >= g.start AND t.us < g.start + 5000000
GROUP BY g.start
"""

VELOCITY_PREVIOUS_SQL = POSTS_SQL + _WINDOWS + "SELECT word, window_start, current, previous, pct_change FROM rated"

VELOCITY_ANCHORED_SQL = POSTS_SQL + _WINDOWS + """
, second AS (
  SELECT word, window_count AS second FROM windows
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY window_start DESC) = 2
), anchored AS (
  SELECT w.word, w.window_start, w.window_count AS current, CAST(coalesce(s.second, 0) AS BIGINT) AS previous
  FROM windows w LEFT JOIN second s USING (word)
)
SELECT word, window_start, current, previous,
       CASE WHEN previous > 0 THEN round((current - previous) * 100.0 / previous, 1)
            WHEN current > 0 THEN 100.0 ELSE 0.0 END AS pct_change
FROM anchored
"""

FASTEST_RISING_SQL = POSTS_SQL + _WINDOWS + "SELECT * FROM rising"

VELOCITY_DIRECTION_SQL = POSTS_SQL + _WINDOWS + """
SELECT position, word, pct_change,
       CASE WHEN pct_change > 0 THEN 'up' WHEN pct_change < 0 THEN 'down' ELSE 'neu' END AS direction,
       CAST(round(abs(pct_change) * 100.0 / greatest(max(abs(pct_change)) OVER (), 1)) AS INTEGER) AS magnitude_pct
FROM rising
"""

WATCHLIST_SERIES_SQL = POSTS_SQL + """
, timed AS (SELECT word, epoch_us(event_time) AS us FROM mentions WHERE event_time IS NOT NULL)
, ticks AS (
  SELECT ((max(us) // 5000000) + 1) * 5000000 - 5000000 * (10 - i) AS tick
  FROM timed, range(11) r(i) GROUP BY i
), cum AS (
  SELECT k.tick, t.word, count(*) AS n FROM ticks k JOIN timed t ON t.us < k.tick GROUP BY 1, 2
), top AS (
  SELECT tick, word, n FROM cum QUALIFY row_number() OVER (PARTITION BY tick ORDER BY n DESC, word) <= 10
)
SELECT make_timestamp(k.tick) AS tick, w.tag AS word, CAST(coalesce(t.n, 0) AS BIGINT) AS "count"
FROM ticks k CROSS JOIN watched w LEFT JOIN top t ON t.tick = k.tick AND t.word = w.tag
"""
TAG_BURSTS_SQL = POSTS_SQL + _WINDOWS + """
, summed AS (
  SELECT word, window_start, window_count,
         coalesce(sum(window_count) OVER (PARTITION BY word ORDER BY window_start RANGE BETWEEN
                  INTERVAL 86400 SECOND PRECEDING AND INTERVAL 30 SECOND PRECEDING), 0) AS s
  FROM windows)
SELECT word, window_start, window_count, s / 2880.0 AS trailing_avg
FROM summed WHERE window_count >= 5 AND window_count * 2880 > 3 * s
"""
