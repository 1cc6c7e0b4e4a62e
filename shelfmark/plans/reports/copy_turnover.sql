-- Loans and days on loan of every copy in the twelve months before noon of 2026-07-01.
WITH w AS (
  SELECT TIMESTAMP '2025-07-01 12:00:00' AS start_ts, TIMESTAMP '2026-07-01 12:00:00' AS now_ts
),
per_copy AS (
  SELECT br.copy_id,
         COUNT(*) FILTER (WHERE br.borrowdate >= w.start_ts AND br.borrowdate <= w.now_ts) AS loans,
         SUM(CASE WHEN br.borrowdate <= w.now_ts
                   AND (br.actualreturndate IS NULL OR br.actualreturndate > w.start_ts)
                  THEN greatest(date_diff('day',
                         CAST(greatest(br.borrowdate, w.start_ts) AS DATE),
                         CAST(least(coalesce(br.actualreturndate, w.now_ts), w.now_ts) AS DATE)), 0)
                  ELSE 0 END) AS days_on_loan,
         MAX(br.borrowdate) AS last_borrowdate
  FROM borrow br, w
  GROUP BY br.copy_id
)
SELECT bc.id AS copy_id, bc.book_id, t.title, bc.serialnumber,
       CAST(coalesce(p.loans, 0) AS BIGINT) AS loans,
       CAST(coalesce(p.days_on_loan, 0) AS BIGINT) AS days_on_loan,
       p.last_borrowdate
FROM bookcopy bc
LEFT JOIN per_copy p ON p.copy_id = bc.id
LEFT JOIN (SELECT id, MIN(title) AS title FROM book GROUP BY id) t ON t.id = bc.book_id
ORDER BY days_on_loan, loans, copy_id
