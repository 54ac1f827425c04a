"""DuckDB statements of what the ETL queries return (used to check them).

They follow the definitions literally: aggregates per side, a left join of received
to sent totals, and a full outer join of the feed and message halves on five keys
compared with ``IS NOT DISTINCT FROM``. ``$day_filter`` selects the days read.
"""

from string import Template

YESTERDAY_FILTER = "CAST(time AS DATE) = DATE '$yesterday'"
ALL_DAYS_FILTER = "TRUE"

_ACTIVITY = """
feed_act AS (
  SELECT user_id, CAST(time AS DATE) AS event_day, gender, age, os,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
  FROM feed_actions WHERE $day_filter
  GROUP BY ALL
), sent AS (
  SELECT user_id, CAST(time AS DATE) AS event_day, gender, age, os,
         CAST(count(*) AS BIGINT) AS message_sent,
         CAST(count(DISTINCT reciever_id) AS BIGINT) AS users_sent
  FROM message_actions WHERE $day_filter
  GROUP BY ALL
), recv AS (
  SELECT reciever_id AS user_id, CAST(time AS DATE) AS event_day,
         CAST(count(*) AS BIGINT) AS messages_received,
         CAST($received_users AS BIGINT) AS users_received
  FROM message_actions WHERE $day_filter AND reciever_id IS NOT NULL
  GROUP BY ALL
), msg_act AS (
  SELECT s.*, coalesce(r.messages_received, 0) AS messages_received, coalesce(r.users_received, 0) AS users_received
  FROM sent s LEFT JOIN recv r ON s.user_id = r.user_id AND s.event_day = r.event_day
), ua AS (
  SELECT coalesce(f.user_id, m.user_id) AS user_id, coalesce(f.event_day, m.event_day) AS event_day,
         coalesce(f.gender, m.gender) AS gender, coalesce(f.age, m.age) AS age, coalesce(f.os, m.os) AS os,
         f.likes, f.views, m.message_sent, m.users_sent, m.messages_received, m.users_received
  FROM feed_act f FULL OUTER JOIN msg_act m
    ON f.user_id IS NOT DISTINCT FROM m.user_id AND f.event_day = m.event_day
   AND f.gender IS NOT DISTINCT FROM m.gender AND f.age IS NOT DISTINCT FROM m.age
   AND f.os IS NOT DISTINCT FROM m.os
), kept AS (
  SELECT r.* FROM recv r
  WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.user_id = r.user_id AND s.event_day = r.event_day)
), ua_kept AS (
  SELECT ua.user_id, ua.event_day, ua.gender, ua.age, ua.os, ua.likes, ua.views,
         CASE WHEN k.user_id IS NOT NULL THEN 0 ELSE ua.message_sent END AS message_sent,
         CASE WHEN k.user_id IS NOT NULL THEN 0 ELSE ua.users_sent END AS users_sent,
         CASE WHEN k.user_id IS NOT NULL THEN k.messages_received ELSE ua.messages_received END AS messages_received,
         CASE WHEN k.user_id IS NOT NULL THEN k.users_received ELSE ua.users_received END AS users_received
  FROM ua LEFT JOIN kept k ON ua.user_id = k.user_id AND ua.event_day = k.event_day
  UNION ALL
  SELECT k.user_id, k.event_day, NULL, NULL, NULL, NULL, NULL, 0, 0, k.messages_received, k.users_received
  FROM kept k
  WHERE NOT EXISTS (SELECT 1 FROM feed_act f WHERE f.user_id = k.user_id AND f.event_day = k.event_day)
)
"""

_MEASURE_SUMS = """
CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes, CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
CAST(coalesce(sum(message_sent), 0) AS BIGINT) AS message_sent, CAST(coalesce(sum(users_sent), 0) AS BIGINT) AS users_sent,
CAST(coalesce(sum(messages_received), 0) AS BIGINT) AS messages_received,
CAST(coalesce(sum(users_received), 0) AS BIGINT) AS users_received
"""

_SLICES = """
sliced AS (
  SELECT 'age' AS dimension, CAST(age AS VARCHAR) AS metric, event_day, """ + _MEASURE_SUMS + """
  FROM $activity WHERE age IS NOT NULL GROUP BY age, event_day
  UNION ALL
  SELECT 'gender', CASE gender WHEN 0 THEN 'famale' WHEN 1 THEN 'male' ELSE CAST(gender AS VARCHAR) END,
         event_day, """ + _MEASURE_SUMS + """
  FROM $activity WHERE gender IS NOT NULL GROUP BY gender, event_day
  UNION ALL
  SELECT 'os', os, event_day, """ + _MEASURE_SUMS + """
  FROM $activity WHERE os IS NOT NULL GROUP BY os, event_day
)
"""

MEASURES = "likes, views, message_sent, users_sent, messages_received, users_received"


def _with(body: str, *, day_filter: str = YESTERDAY_FILTER, received_users: str = "count(DISTINCT reciever_id)",
          activity: str = "ua") -> str:
    text = "WITH " + _ACTIVITY + ", " + _SLICES + body
    text = Template(text).safe_substitute(day_filter=day_filter, received_users=received_users, activity=activity)
    return text


USER_FEED_ACTIVITY_SQL = _with("SELECT * FROM feed_act")
USER_MESSAGES_SENT_SQL = _with("SELECT * FROM sent")
USER_MESSAGES_RECEIVED_SQL = _with("SELECT * FROM recv")
USER_MESSAGES_RECEIVED_DISTINCT_SENDERS_SQL = _with("SELECT * FROM recv", received_users="count(DISTINCT user_id)")
USER_MESSAGE_ACTIVITY_SQL = _with("SELECT * FROM msg_act")
USER_ACTIVITY_SQL = _with("SELECT * FROM ua")
USER_ACTIVITY_KEEP_RECEIVERS_SQL = _with("SELECT * FROM ua_kept")
USER_ACTIVITY_ALL_DAYS_SQL = _with("SELECT * FROM ua", day_filter=ALL_DAYS_FILTER)
SLICE_BY_AGE_SQL = _with(f"SELECT metric, event_day, {MEASURES} FROM sliced WHERE dimension = 'age'")
SLICE_BY_GENDER_SQL = _with(f"SELECT metric, event_day, {MEASURES} FROM sliced WHERE dimension = 'gender'")
SLICE_BY_OS_SQL = _with(f"SELECT metric, event_day, {MEASURES} FROM sliced WHERE dimension = 'os'")
DAILY_SLICES_SQL = _with(f"SELECT metric, strftime(event_day, '%Y-%m-%dT%H:%M:%S') AS event_day, {MEASURES} FROM sliced")
DAILY_SLICES_WITH_DIMENSION_SQL = _with("SELECT * FROM sliced")
DAILY_SLICES_CORRECTED_SQL = _with(
    "SELECT * FROM sliced", received_users="count(DISTINCT user_id)", activity="ua_kept"
)
STORED_SLICES_SQL = _with(f"SELECT metric, CAST(event_day AS TIMESTAMP) AS event_day, {MEASURES} FROM sliced")
DAILY_SLICES_ALL_DAYS_SQL = _with(
    f"SELECT metric, CAST(event_day AS TIMESTAMP) AS event_day, {MEASURES} FROM sliced", day_filter=ALL_DAYS_FILTER
)
DAILY_SLICES_TABLE_SQL = STORED_SLICES_SQL

SLICE_TOTALS_CHECK_SQL = _with("""
SELECT t.*, d.dropped_rows, eq.all_equal
FROM (
  SELECT d.dimension, DATE '$yesterday' AS event_day,
         CAST(coalesce(sum(s.likes), 0) AS BIGINT) AS likes, CAST(coalesce(sum(s.views), 0) AS BIGINT) AS views,
         CAST(coalesce(sum(s.message_sent), 0) AS BIGINT) AS message_sent,
         CAST(coalesce(sum(s.users_sent), 0) AS BIGINT) AS users_sent,
         CAST(coalesce(sum(s.messages_received), 0) AS BIGINT) AS messages_received,
         CAST(coalesce(sum(s.users_received), 0) AS BIGINT) AS users_received
  FROM (VALUES ('age'), ('gender'), ('os')) d(dimension) LEFT JOIN sliced s ON s.dimension = d.dimension
  GROUP BY d.dimension
) t
JOIN (
  SELECT 'age' AS dimension, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS dropped_rows FROM ua
  UNION ALL SELECT 'gender', CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) FROM ua
  UNION ALL SELECT 'os', CAST(count(*) FILTER (WHERE os IS NULL) AS BIGINT) FROM ua
) d USING (dimension)
CROSS JOIN (
  SELECT count(DISTINCT likes) = 1 AND count(DISTINCT views) = 1 AND count(DISTINCT message_sent) = 1
     AND count(DISTINCT users_sent) = 1 AND count(DISTINCT messages_received) = 1
     AND count(DISTINCT users_received) = 1 AS all_equal
  FROM (
    SELECT d.dimension, coalesce(sum(s.likes), 0) AS likes, coalesce(sum(s.views), 0) AS views,
           coalesce(sum(s.message_sent), 0) AS message_sent, coalesce(sum(s.users_sent), 0) AS users_sent,
           coalesce(sum(s.messages_received), 0) AS messages_received,
           coalesce(sum(s.users_received), 0) AS users_received
    FROM (VALUES ('age'), ('gender'), ('os')) d(dimension) LEFT JOIN sliced s ON s.dimension = d.dimension
    GROUP BY d.dimension
  )
) eq
""")
