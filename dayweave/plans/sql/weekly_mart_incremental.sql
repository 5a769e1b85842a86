-- uses: weekly_summary_mart, touched_days
WITH earlier AS (
    SELECT s.subject_id, date_trunc('week', day)::DATE AS week_start, count(*) AS days_tracked
    FROM (SELECT DISTINCT subject_id, day FROM typed_sleep WHERE loaded_at < '2024-03-01') AS s
    LEFT JOIN (SELECT * FROM typed_weather WHERE loaded_at < '2024-03-01') AS w
        ON w.subject_id = s.subject_id AND w.dt::DATE = s.day
    GROUP BY ALL
)
SELECT m.*, e.days_tracked AS previous_days_tracked
FROM weekly_summary_mart AS m
SEMI JOIN touched_days AS t
    ON t.subject_id = m.subject_id AND date_trunc('week', t.day)::DATE IS NOT DISTINCT FROM m.week_start
LEFT JOIN earlier AS e ON e.subject_id = m.subject_id AND e.week_start IS NOT DISTINCT FROM m.week_start
