-- Policy rows outside GBR, CAN, USA and BRA still within 1,080 days of 2023-01-20.
SELECT *
FROM policy_tracker
WHERE alpha_3_code IS NOT NULL
  AND alpha_3_code NOT IN ('GBR', 'CAN', 'USA', 'BRA')
  AND date > CAST(DATE '2023-01-20' - INTERVAL 1080 DAY AS DATE)
