-- Open loans past due per bucket of days overdue at noon of 2026-07-01.
WITH due AS (
  SELECT member_id,
         date_diff('day', CAST(expectedreturndate AS DATE),
                   CAST(TIMESTAMP '2026-07-01 12:00:00' AS DATE)) AS days
  FROM borrow
  WHERE actualreturndate IS NULL
    AND expectedreturndate < TIMESTAMP '2026-07-01 12:00:00'
),
b AS (
  SELECT *,
         CASE WHEN days <= 7 THEN '0-7' WHEN days <= 30 THEN '8-30'
              WHEN days <= 90 THEN '31-90' ELSE 'over 90' END AS bucket,
         CASE WHEN days <= 7 THEN 0 WHEN days <= 30 THEN 8
              WHEN days <= 90 THEN 31 ELSE 91 END AS min_days
  FROM due
)
SELECT bucket, CAST(min_days AS INTEGER) AS min_days, COUNT(*) AS loans,
       COUNT(DISTINCT member_id) AS members,
       CAST(SUM(days) * 5.00 AS DECIMAL(20,2)) AS accrued_fines
FROM b
GROUP BY bucket, min_days
ORDER BY min_days
