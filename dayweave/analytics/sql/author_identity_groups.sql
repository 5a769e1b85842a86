WITH RECURSIVE authored AS (
    SELECT nullif(lower(trim(author_name, ' ')), '') AS name, lower(trim(author_email, ' ')) AS email, sha
    FROM raw_commits
    WHERE email <> ''
), aliases AS (
    SELECT DISTINCT name, email FROM authored
), reached (email, other) AS (
    SELECT email, email FROM aliases
    UNION
    SELECT reached.email, b.email
    FROM reached JOIN aliases AS a ON a.email = other JOIN aliases AS b ON b.name = a.name
), members AS (
    SELECT email, min(other) AS identity_email, count(*) AS addresses FROM reached GROUP BY email
)
SELECT members.*, commits
FROM members JOIN (
    SELECT identity_email, count(DISTINCT sha) AS commits FROM authored JOIN members USING (email) GROUP BY ALL
) USING (identity_email)
