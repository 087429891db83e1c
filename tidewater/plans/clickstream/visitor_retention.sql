-- Share of each month's new visitors who come back in each later month.
WITH m AS (SELECT DISTINCT fullVisitorId, substr(date, 1, 6) AS month FROM web_sessions),
c AS (SELECT fullVisitorId, MIN(month) AS cohort_month FROM m GROUP BY fullVisitorId),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_visitors FROM c GROUP BY cohort_month)
SELECT cohort_month,
       CAST(date_diff('month', strptime(cohort_month || '01', '%Y%m%d'), strptime(month || '01', '%Y%m%d'))
            AS INTEGER) AS months_later,
       cohort_visitors,
       COUNT(*) AS returning_visitors,
       COUNT(*) / cohort_visitors AS retention
FROM m
JOIN c USING (fullVisitorId)
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_visitors
