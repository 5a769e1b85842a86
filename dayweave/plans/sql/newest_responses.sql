-- uses: good_responses, feed_settings
SELECT response_id, subject_id, feed, document
FROM good_responses JOIN feed_settings USING (subject_id, feed)
WHERE skipped IS NULL
QUALIFY row_number() OVER (PARTITION BY subject_id, feed ORDER BY fetched_at DESC, response_id DESC) = 1
