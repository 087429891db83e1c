-- Export defects over the whole session table.
SELECT CAST(COUNT(*) AS BIGINT) AS "rows",
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_sessions)) AS BIGINT) AS repeated,
       CAST(COUNT(*) FILTER (WHERE hits IS NULL) AS BIGINT) AS null_hits,
       CAST(COUNT(*) FILTER (WHERE len(hits) = 0) AS BIGINT) AS empty_hits,
       CAST(COUNT(*) FILTER (WHERE hits IS NOT NULL AND totals.hits IS NOT NULL AND len(hits) <> totals.hits) AS BIGINT)
           AS hits_mismatch,
       CAST(COUNT(*) FILTER (WHERE geoNetwork.country IS NULL OR geoNetwork.country = '(not set)') AS BIGINT)
           AS no_country,
       CAST((SELECT MAX(c) FROM (SELECT COUNT(*) AS c FROM web_sessions GROUP BY fullVisitorId)) AS DOUBLE) / COUNT(*)
           AS top_visitor_share
FROM web_sessions
