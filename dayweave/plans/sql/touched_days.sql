-- uses: typed_sleep, typed_weather, typed_commits
SELECT subject_id, day FROM typed_sleep WHERE loaded_at >= '2024-03-01'
UNION
SELECT subject_id, dt::DATE FROM typed_weather WHERE loaded_at >= '2024-03-01' AND dt IS NOT NULL
UNION
SELECT subject_id, committed_at::DATE FROM typed_commits
WHERE loaded_at >= '2024-03-01' AND committed_at IS NOT NULL
