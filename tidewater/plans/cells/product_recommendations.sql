-- Per user, the five products that users with the same products had most often.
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
),
held AS (
    SELECT DISTINCT split_part(row_key, '#', 1) AS "user", value AS product
    FROM cells
    WHERE family IN ('Engagements', 'Sales') AND value IS NOT NULL
),
shared AS (
    SELECT a.product AS p, b.product AS q, COUNT(*) AS users
    FROM held a JOIN held b ON a."user" = b."user" AND a.product <> b.product
    GROUP BY 1, 2
),
scored AS (
    SELECT h."user", s.q AS product, CAST(SUM(s.users) AS BIGINT) AS score
    FROM held h JOIN shared s ON h.product = s.p
    GROUP BY 1, 2
),
ranked AS (
    SELECT "user", CAST(ROW_NUMBER() OVER (PARTITION BY "user" ORDER BY score DESC, product) AS INTEGER) AS rank, product, score
    FROM scored ANTI JOIN held USING ("user", product)
)
SELECT "user", rank, product, score FROM ranked WHERE rank <= 5
