-- Rows per date partition left after expiring partitions older than 1,080 days as of 2024-01-20.
SELECT date, CAST(COUNT(*) AS BIGINT) AS "rows"
FROM policy_tracker
WHERE alpha_3_code IS NOT NULL
  AND alpha_3_code NOT IN ('GBR', 'CAN', 'USA', 'BRA')
  AND date > CAST(DATE '2024-01-20' - INTERVAL 1080 DAY AS DATE)
GROUP BY date
