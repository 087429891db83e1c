-- Articles whose normalized body repeats another's, mapped to the smallest article id with that body.
WITH n AS (
    SELECT article_id, trim(regexp_replace(lower(nfc_normalize(body)), '[\s\p{Z}]+', ' ', 'g')) AS norm
    FROM news_articles
    WHERE body IS NOT NULL
),
g AS (
    SELECT article_id, norm, MIN(article_id) OVER (PARTITION BY norm) AS duplicate_of
    FROM n
    WHERE norm <> ''
)
SELECT article_id, duplicate_of FROM g WHERE article_id <> duplicate_of
