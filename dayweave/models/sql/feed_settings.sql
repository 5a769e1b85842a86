SELECT subject_id, unnest(['sleep', 'activity']) AS feed,
       CASE WHEN has_ring_token IS NOT TRUE THEN 'skipped_missing_env' END AS skipped
FROM subjects
UNION ALL
SELECT subject_id, 'commits',
       CASE WHEN has_code_token IS NOT TRUE OR coalesce(code_user, '') = '' THEN 'skipped_missing_env' END
FROM subjects
UNION ALL
SELECT subject_id, 'weather',
       CASE WHEN coalesce(weather_setting, '') = '' OR lower(trim(weather_setting)) IN ('skip', 'none')
                THEN 'skipped_no_api_key'
            WHEN lat IS NULL OR lon IS NULL THEN 'skipped_missing_env' END
FROM subjects
