-- Purchases by the visitor's first channel and the channel of the purchase.
WITH d AS (SELECT DISTINCT * FROM web_sessions),
first_sessions AS (
    SELECT fullVisitorId, channelGrouping AS first_channel
    FROM d
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY fullVisitorId ORDER BY visitStartTime, visitNumber, visitId, channelGrouping
    ) = 1
)
SELECT first_channel,
       channelGrouping AS purchase_channel,
       COUNT(*) AS purchases,
       COUNT(DISTINCT fullVisitorId) AS buyers,
       COALESCE(SUM(totals.transactionRevenue), 0) / 1000000.0 AS revenue
FROM d
JOIN first_sessions USING (fullVisitorId)
WHERE totals.transactions > 0
GROUP BY ALL
