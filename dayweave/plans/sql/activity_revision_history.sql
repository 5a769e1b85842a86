-- uses: typed_activity
WITH states AS (
    SELECT * FROM typed_activity
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, id, loaded_at ORDER BY steps DESC NULLS LAST, activity_score DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM states
    WINDOW loads AS (PARTITION BY subject_id, id ORDER BY loaded_at)
    QUALIFY row_number() OVER loads = 1
         OR steps IS DISTINCT FROM lag(steps) OVER loads
         OR activity_score IS DISTINCT FROM lag(activity_score) OVER loads
)
SELECT subject_id, id, (row_number() OVER loads)::INTEGER AS version, steps, activity_score,
       loaded_at AS valid_from, lead(loaded_at) OVER loads AS valid_to
FROM changes
WINDOW loads AS (PARTITION BY subject_id, id ORDER BY loaded_at)
