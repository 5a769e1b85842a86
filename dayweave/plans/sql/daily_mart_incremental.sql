-- uses: daily_wellness_mart, touched_days
SELECT m.*,
       if(EXISTS (
           SELECT 1 FROM typed_sleep AS s
           WHERE s.loaded_at < '2024-03-01' AND s.subject_id = m.subject_id AND s.day IS NOT DISTINCT FROM m.day
       ), 'updated', 'inserted') AS action
FROM daily_wellness_mart AS m
SEMI JOIN touched_days AS t ON t.subject_id = m.subject_id AND t.day IS NOT DISTINCT FROM m.day
