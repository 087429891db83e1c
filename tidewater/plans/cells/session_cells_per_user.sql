-- Per user: sessions, engagement cells and purchase cells among the accepted session cells.
WITH rec AS (
    SELECT decode(row_key) AS row_key, decode(payload) AS p
    FROM cell_records
    WHERE starts_with(source_file, 'session-export')
),
ok AS (SELECT row_key, p FROM rec WHERE COALESCE(CASE WHEN json_valid(p) THEN json_type(p) END, '') = 'ARRAY'),
cells AS (
    SELECT row_key,
           unnest(from_json(p, '[{"family": "VARCHAR", "qualifier": "VARCHAR", "ts": "BIGINT", "value": "VARCHAR"}]'),
                  recursive := true)
    FROM ok
)
, d AS (
    SELECT DISTINCT row_key, family, qualifier, ts FROM cells WHERE family IN ('Engagements', 'Sales')
)
SELECT split_part(row_key, '#', 1) AS "user",
       CAST(COUNT(DISTINCT row_key) AS BIGINT) AS sessions,
       CAST(COUNT(*) FILTER (WHERE family = 'Engagements') AS BIGINT) AS engagements,
       CAST(COUNT(*) FILTER (WHERE family = 'Sales') AS BIGINT) AS purchases
FROM d
GROUP BY 1
