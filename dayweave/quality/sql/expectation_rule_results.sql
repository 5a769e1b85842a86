WITH texts AS (
    SELECT 'sleep' AS feed, measure, text
    FROM raw_sleep UNPIVOT INCLUDE NULLS (text FOR measure IN (
        total_sleep_duration, rem_sleep_duration, deep_sleep_duration, light_sleep_duration, efficiency,
        lowest_heart_rate, average_heart_rate))
    UNION ALL
    SELECT 'activity', measure, text
    FROM raw_activity UNPIVOT INCLUDE NULLS (text FOR measure IN (
        score, active_calories, total_calories, steps, equivalent_walking_distance, sedentary_time))
), measured AS (
    SELECT feed, measure, $number(text) AS value, 1 AS one FROM texts
), counted AS (
    SELECT rule_id,
           CASE kind WHEN 'not_null' THEN count(one) WHEN 'between' THEN count(value) ELSE 0 END AS checked,
           CASE kind WHEN 'not_null' THEN count(one) - count(value)
                     WHEN 'between' THEN count(*) FILTER (value < min_value OR value > max_value)
                     ELSE 0 END AS unexpected
    FROM expectation_rules LEFT JOIN measured USING (feed, measure)
    WHERE kind IN ('exists', 'not_null', 'between') AND CASE feed
        WHEN 'sleep' THEN measure IN (
            'total_sleep_duration', 'rem_sleep_duration', 'deep_sleep_duration', 'light_sleep_duration',
            'efficiency', 'lowest_heart_rate', 'average_heart_rate')
        WHEN 'activity' THEN measure IN (
            'score', 'active_calories', 'total_calories', 'steps', 'equivalent_walking_distance',
            'sedentary_time') END
    GROUP BY rule_id, kind
), judged AS (
    SELECT rule_id, suite, checked, unexpected,
           coalesce(checked = 0 OR (checked - unexpected) / checked >= coalesce(mostly, 1), false) AS passed
    FROM expectation_rules LEFT JOIN counted USING (rule_id)
)
SELECT *, bool_and(passed) OVER (PARTITION BY suite) AS suite_passed FROM judged
