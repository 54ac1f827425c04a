"""What :func:`feedpulse.plans.alerts.anomaly_breakdown` returns, as a DuckDB statement.

It takes the backtest as a view ``backtest``, and states everything after that.
"""

ANOMALY_BREAKDOWN = """
WITH rows AS (
    SELECT 'feed' AS log, time_bucket(INTERVAL 15 MINUTE, time) AS bucket, user_id, action, gender, age, os, city FROM feed_actions
    UNION ALL
    SELECT 'message', time_bucket(INTERVAL 15 MINUTE, time), user_id, NULL, gender, age, os, city FROM message_actions
), anomalies AS (
    SELECT metric, ts, CASE WHEN metric IN ('message_users', 'messages') THEN 'message' ELSE 'feed' END AS log
    FROM backtest WHERE is_anomaly
), buckets AS (
    SELECT a.metric, a.log, a.ts, b.ts AS bucket
    FROM anomalies a JOIN backtest b ON a.metric = b.metric AND b.value IS NOT NULL
        AND (b.ts = a.ts OR b.ts IN (SELECT a.ts - to_days(CAST(d AS INTEGER)) FROM range(1, 9) r(d)))
), labelled AS (
    SELECT log, bucket, user_id, action, 'gender' AS dimension,
        CASE gender WHEN 0 THEN 'famale' WHEN 1 THEN 'male' ELSE CAST(gender AS VARCHAR) END AS segment FROM rows
    UNION ALL SELECT log, bucket, user_id, action, 'age', CAST(age AS VARCHAR) FROM rows
    UNION ALL SELECT log, bucket, user_id, action, 'os', os FROM rows
    UNION ALL SELECT log, bucket, user_id, action, 'city', city FROM rows
), counted AS (
    SELECT log, bucket, dimension, segment, count(DISTINCT user_id) AS users, count(user_id) AS messages,
        count(user_id) FILTER (WHERE action = 'view') AS views, count(user_id) FILTER (WHERE action = 'like') AS likes
    FROM labelled GROUP BY ALL
), segments AS (
    SELECT DISTINCT metric, log, ts, dimension, segment FROM buckets JOIN counted USING (log, bucket)
), figures AS (
    SELECT s.metric, s.ts, s.dimension, s.segment, b.bucket,
        CASE s.metric
            WHEN 'views' THEN coalesce(c.views, 0) WHEN 'likes' THEN coalesce(c.likes, 0) WHEN 'messages' THEN coalesce(c.messages, 0)
            WHEN 'ctr' THEN CASE WHEN c.views > 0 THEN round_even(100.0::DOUBLE * c.likes / c.views, 0) / 100 END
            ELSE coalesce(c.users, 0) END::DOUBLE AS figure
    FROM segments s JOIN buckets b ON s.metric = b.metric AND s.ts = b.ts
    LEFT JOIN counted c ON c.log = s.log AND c.bucket = b.bucket AND c.dimension = s.dimension AND c.segment IS NOT DISTINCT FROM s.segment
), compared AS (
    SELECT metric, ts, dimension, segment, max(figure) FILTER (WHERE bucket = ts) AS value, median(figure) FILTER (WHERE bucket <> ts) AS usual
    FROM figures GROUP BY ALL
)
SELECT metric, ts, dimension, segment, value, usual, round(value - usual, 3) AS change FROM compared
"""
