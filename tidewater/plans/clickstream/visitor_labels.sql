-- One return-purchase label per visitor.
SELECT fullVisitorId,
       CAST(MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS INTEGER)
           AS will_buy_on_return_visit
FROM web_sessions
GROUP BY fullVisitorId
