-- Distinct visitors per return-purchase label.
WITH labels AS (
    SELECT fullVisitorId,
           CAST(MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS INTEGER)
               AS will_buy_on_return_visit
    FROM web_sessions
    GROUP BY fullVisitorId
)
SELECT CAST(COUNT(*) AS BIGINT) AS total_visitors, will_buy_on_return_visit
FROM labels
GROUP BY will_buy_on_return_visit
