-- Books with no loan started in the six months before the reporting instant.
SELECT b.*
FROM book b
WHERE NOT EXISTS (
  SELECT 1
  FROM bookcopy bc
  JOIN borrow br ON bc.id = br.copy_id
  WHERE bc.book_id = b.id
    AND br.borrowdate >= TIMESTAMP '2026-07-01 12:00:00' - INTERVAL 6 MONTH
)
