-- uses: typed_sleep
WITH totals AS (
    SELECT subject_id, date_trunc('week', day)::DATE AS week_start, count(*) AS sessions,
           sum(deep_sleep_duration) AS deep, sum(rem_sleep_duration) AS rem, sum(light_sleep_duration) AS light
    FROM typed_sleep
    WHERE day IS NOT NULL AND deep_sleep_duration BETWEEN 0 AND 86400
      AND rem_sleep_duration BETWEEN 0 AND 86400 AND light_sleep_duration BETWEEN 0 AND 86400
    GROUP BY ALL
), shares AS (
    SELECT subject_id, week_start, sessions, deep / nullif(deep + rem + light, 0) AS deep_share,
           rem / nullif(deep + rem + light, 0) AS rem_share, light / nullif(deep + rem + light, 0) AS light_share
    FROM totals
)
SELECT s.*, s.deep_share - b.deep_share AS deep_change, s.rem_share - b.rem_share AS rem_change,
       s.light_share - b.light_share AS light_change
FROM shares AS s LEFT JOIN shares AS b ON b.subject_id = s.subject_id AND b.week_start = s.week_start - 7
