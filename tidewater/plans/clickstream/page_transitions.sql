-- Consecutive page views within a session, with entries from and exits to NULL.
WITH d AS (SELECT ROW_NUMBER() OVER () AS session, hits FROM (SELECT DISTINCT * FROM web_sessions)),
h AS (SELECT session, UNNEST(hits) AS hit FROM d),
v AS (
    SELECT session, hit.page.pagePath AS path,
           ROW_NUMBER() OVER (
               PARTITION BY session
               ORDER BY hit.hitNumber NULLS FIRST, hit.time NULLS FIRST, hit.page.pagePath
           ) AS n
    FROM h
    WHERE hit.type = 'PAGE' AND hit.page.pagePath IS NOT NULL
),
steps AS (
    SELECT LAG(path) OVER (PARTITION BY session ORDER BY n) AS from_page, path AS to_page FROM v
    UNION ALL
    SELECT LAST(path ORDER BY n), NULL FROM v GROUP BY session
)
SELECT from_page, to_page, COUNT(*) AS transitions
FROM steps
GROUP BY from_page, to_page
