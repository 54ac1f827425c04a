"""DuckDB statements of what the audience queries return (used to check them)."""

ACTIVE_DAYS_SQL = """
SELECT user_id, CAST(time AS DATE) AS d, 1 AS feed, 0 AS messenger FROM feed_actions WHERE user_id IS NOT NULL
UNION SELECT user_id, CAST(time AS DATE), 0, 1 FROM message_actions WHERE user_id IS NOT NULL
"""

USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, d FROM (""" + ACTIVE_DAYS_SQL + """)),
c AS (SELECT user_id, min(d) AS cohort_day FROM a GROUP BY 1),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_day, CAST(d - cohort_day AS INTEGER) AS day_n, any_value(cohort_size) AS cohort_size,
       count(*) AS active_users, CAST(count(*) AS DOUBLE) / any_value(cohort_size) AS retention
FROM a JOIN c USING (user_id) JOIN s USING (cohort_day)
GROUP BY 1, 2
"""

AUDIENCE_GROWTH_WEEKLY_SQL = """
WITH w AS (
  SELECT user_id, CAST(date_trunc('week', d) AS DATE) AS week_start, max(feed) AS f, max(messenger) AS m
  FROM (""" + ACTIVE_DAYS_SQL + """) GROUP BY 1, 2
), k AS (
  SELECT w.*, EXISTS (SELECT 1 FROM w p WHERE p.user_id = w.user_id AND p.week_start = w.week_start - 7) AS last_week,
         EXISTS (SELECT 1 FROM w p WHERE p.user_id = w.user_id AND p.week_start < w.week_start) AS earlier
  FROM w
), gone AS (
  SELECT week_start + 7 AS week_start, count(*) AS n FROM w
  WHERE NOT EXISTS (SELECT 1 FROM w q WHERE q.user_id = w.user_id AND q.week_start = w.week_start + 7) GROUP BY 1
)
SELECT k.week_start, count(*) AS users, count(*) FILTER (WHERE m = 0) AS feed_only,
       count(*) FILTER (WHERE f = 0) AS messenger_only, count(*) FILTER (WHERE f = 1 AND m = 1) AS both_products,
       count(*) FILTER (WHERE NOT earlier) AS new_users, count(*) FILTER (WHERE last_week) AS stayed_users,
       count(*) FILTER (WHERE earlier AND NOT last_week) AS returned_users, coalesce(any_value(gone.n), 0) AS left_users
FROM k LEFT JOIN gone ON gone.week_start = k.week_start
GROUP BY 1
"""

WEEKLY_POST_ENGAGEMENT_SQL = """
SELECT post_id, count(user_id) FILTER (WHERE action = 'view') AS views, count(user_id) FILTER (WHERE action = 'like') AS likes,
       count(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE action = 'like') AS likers,
       CAST(count(user_id) FILTER (WHERE action = 'like') AS DOUBLE) / nullif(count(user_id) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) >= DATE '$week_start' AND CAST(time AS DATE) < DATE '$today' AND action IN ('view', 'like')
GROUP BY 1
"""

ROLLING_ACTIVE_USERS_SQL = """
WITH a AS (SELECT DISTINCT CAST(time AS DATE) AS d, user_id FROM feed_actions WHERE user_id IS NOT NULL),
c AS (
  SELECT CAST(unnest(generate_series(min(CAST(time AS DATE)), max(CAST(time AS DATE)), INTERVAL 1 DAY)) AS DATE) AS event_day
  FROM feed_actions
), w AS (SELECT CAST(unnest([1, 7, 28]) AS INTEGER) AS window_days)
SELECT event_day, window_days, count(DISTINCT user_id) AS active_users
FROM c CROSS JOIN w LEFT JOIN a ON a.d > event_day - window_days AND a.d <= event_day
GROUP BY 1, 2
"""

USER_SESSIONS_SQL = """
WITH e AS (
  SELECT user_id, time, action, post_id, false AS sent FROM feed_actions WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, time, NULL, NULL, true FROM message_actions WHERE user_id IS NOT NULL
), b AS (
  SELECT *, CASE WHEN time <= lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM e
), s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM b)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE sent) AS messages_sent, count(DISTINCT post_id) AS posts
FROM s GROUP BY user_id, visit
"""

USER_PROFILE_HISTORY_SQL = """
WITH e AS (
  SELECT user_id, CAST(time AS DATE) AS d, gender, age, os, city FROM feed_actions
  UNION ALL SELECT user_id, CAST(time AS DATE), gender, age, os, city FROM message_actions
), n AS (SELECT *, count(*) AS n FROM e WHERE user_id IS NOT NULL GROUP BY ALL),
best AS (
  SELECT * FROM n QUALIFY row_number() OVER (
    PARTITION BY user_id, d ORDER BY n DESC, gender NULLS FIRST, age NULLS FIRST, os NULLS FIRST, city NULLS FIRST) = 1
), changed AS (
  SELECT * FROM best WINDOW u AS (PARTITION BY user_id ORDER BY d)
  QUALIFY row_number() OVER u = 1 OR lag(gender) OVER u IS DISTINCT FROM gender OR lag(age) OVER u IS DISTINCT FROM age
    OR lag(os) OVER u IS DISTINCT FROM os OR lag(city) OVER u IS DISTINCT FROM city
)
SELECT user_id, d AS valid_from, CAST(lead(d) OVER (PARTITION BY user_id ORDER BY d) - 1 AS DATE) AS valid_to, gender, age, os, city
FROM changed
"""
