-- Recommendation export cells under the Recommendations family, one per coordinate.
WITH rec AS (
    SELECT decode(row_key) AS row_key, decode(payload) AS p
    FROM cell_records
    WHERE starts_with(source_file, 'recommendation-export')
),
ok AS (SELECT row_key, p FROM rec WHERE COALESCE(CASE WHEN json_valid(p) THEN json_type(p) END, '') = 'ARRAY'),
cells AS (
    SELECT row_key,
           unnest(from_json(p, '[{"family": "VARCHAR", "qualifier": "VARCHAR", "ts": "BIGINT", "value": "VARCHAR"}]'),
                  recursive := true)
    FROM ok
)
SELECT row_key, family, qualifier, ts, MIN(value) AS value
FROM cells
WHERE family = 'Recommendations'
GROUP BY row_key, family, qualifier, ts
