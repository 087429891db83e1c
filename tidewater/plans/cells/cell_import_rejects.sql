-- Export records refused for an unreadable payload and cells refused for an undeclared family, per source file.
WITH rec AS (
    SELECT source_file, decode(payload) AS p FROM cell_records
),
bad AS (
    SELECT source_file, 'unreadable_payload' AS reason, COUNT(*) AS items
    FROM rec
    WHERE COALESCE(CASE WHEN json_valid(p) THEN json_type(p) END, '') <> 'ARRAY'
    GROUP BY source_file
),
cells AS (
    SELECT source_file,
           unnest(from_json(p, '[{"family": "VARCHAR", "qualifier": "VARCHAR", "ts": "BIGINT", "value": "VARCHAR"}]'),
                  recursive := true)
    FROM rec
    WHERE COALESCE(CASE WHEN json_valid(p) THEN json_type(p) END, '') = 'ARRAY'
),
undeclared AS (
    SELECT source_file, 'undeclared_family' AS reason, COUNT(*) AS items
    FROM cells
    WHERE NOT COALESCE((starts_with(source_file, 'session-export') AND family IN ('Engagements', 'Sales'))
                    OR (starts_with(source_file, 'recommendation-export') AND family = 'Recommendations'), false)
    GROUP BY source_file
)
SELECT source_file, reason, CAST(items AS BIGINT) AS items FROM bad
UNION ALL
SELECT source_file, reason, CAST(items AS BIGINT) AS items FROM undeclared
