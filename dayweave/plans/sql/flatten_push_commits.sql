SELECT subject_id, event_id, repo.name AS repo, item.sha, item.message, item.author.name AS author_name,
       item.author.email AS author_email, item.url, created_at AS pushed_at
FROM (SELECT *, unnest(payload.commits) AS item FROM account_events WHERE event_type = 'PushEvent')
