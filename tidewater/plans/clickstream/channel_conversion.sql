-- Sessions, buying sessions, revenue and conversion per channel over distinct rows.
WITH d AS (SELECT DISTINCT * FROM web_sessions)
SELECT channelGrouping,
       CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(COUNT(*) FILTER (WHERE totals.transactions > 0) AS BIGINT) AS buying_sessions,
       CAST(COALESCE(SUM(totals.transactionRevenue), 0) AS DOUBLE) / 1000000.0 AS revenue,
       CAST(COUNT(*) FILTER (WHERE totals.transactions > 0) AS DOUBLE) / COUNT(*) AS conversion_rate
FROM d
GROUP BY channelGrouping
