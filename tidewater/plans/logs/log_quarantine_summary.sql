-- Bad log lines per source file and kind of defect.
SELECT source_file,
       CASE WHEN trim(line) = '' THEN 'empty'
            WHEN NOT COALESCE(json_valid(line), false) THEN 'not_json'
            ELSE 'not_object' END AS defect,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM web_logs
WHERE COALESCE(CASE WHEN json_valid(line) THEN json_type(line) END, '') <> 'OBJECT'
GROUP BY 1, 2
