-- Late returns whose charges differ from what the billing rule asks.
WITH late AS (
  SELECT b.id AS loan_id,
         (SELECT MIN(CAST(date_diff('day', b.borrowdate::DATE, b.actualreturndate::DATE) * k.priceperday
                 + date_diff('day', b.expectedreturndate::DATE, b.actualreturndate::DATE) * 5.00 AS DECIMAL(20,2)))
          FROM bookcopy c JOIN book k ON k.id = c.book_id WHERE c.id = b.copy_id) AS due
  FROM borrow b WHERE b.actualreturndate > b.expectedreturndate
),
sums AS (
  SELECT borrowingid, COUNT(*) AS n, SUM(totalamount) AS total, SUM(totalamount) FILTER (status) AS settled
  FROM payment GROUP BY borrowingid
)
SELECT loan_id, due, coalesce(n, 0) AS charges, coalesce(total, 0)::DECIMAL(20,2) AS charged,
       coalesce(settled, 0)::DECIMAL(20,2) AS paid, (coalesce(total, 0) - due)::DECIMAL(20,2) AS difference
FROM late LEFT JOIN sums ON borrowingid = loan_id
WHERE difference IS NULL OR difference <> 0
