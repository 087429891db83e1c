-- Daily sessions, distinct visitors, new visitors and bounce rate over distinct rows.
WITH d AS (SELECT DISTINCT * FROM web_sessions)
SELECT date,
       CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(COUNT(DISTINCT fullVisitorId) AS BIGINT) AS visitors,
       CAST(COUNT(*) FILTER (WHERE totals.newVisits = 1) AS BIGINT) AS new_visitors,
       CAST(COUNT(*) FILTER (WHERE totals.bounces = 1) AS DOUBLE) / COUNT(*) AS bounce_rate
FROM d
GROUP BY date
