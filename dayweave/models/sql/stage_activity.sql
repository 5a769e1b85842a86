-- uses: typed_activity
SELECT * EXCLUDE (loaded_at) FROM typed_activity
