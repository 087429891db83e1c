-- Typed events from every line that is one JSON object, repeated events kept.
WITH l AS (
    SELECT source_file, line_no, line,
           COALESCE(CASE WHEN json_valid(line) THEN json_type(line) END, '') = 'OBJECT' AS good
    FROM web_logs
),
e AS (
    SELECT CASE WHEN json_type(line, '$.ip') = 'VARCHAR' THEN json_extract_string(line, '$.ip') END AS ip,
           CASE WHEN json_type(line, '$.user_id') = 'VARCHAR' THEN json_extract_string(line, '$.user_id') END AS user_id,
           CASE WHEN json_type(line, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(line, '$.lat') AS DOUBLE) END AS lat,
           CASE WHEN json_type(line, '$.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(line, '$.lng') AS DOUBLE) END AS lng,
           CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(line, '$.timestamp'),
                                       '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
                THEN TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ) END AS "timestamp",
           CASE WHEN json_type(line, '$.http_request') = 'VARCHAR'
                THEN json_extract_string(line, '$.http_request') END AS http_request,
           CASE WHEN json_type(line, '$.http_response') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(line, '$.http_response') AS BIGINT) END AS http_response,
           CASE WHEN json_type(line, '$.num_bytes') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(line, '$.num_bytes') AS BIGINT) END AS num_bytes,
           CASE WHEN json_type(line, '$.user_agent') = 'VARCHAR'
                THEN json_extract_string(line, '$.user_agent') END AS user_agent
    FROM l
    WHERE good
)
SELECT * FROM e
