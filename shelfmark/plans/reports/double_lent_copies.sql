-- Copies with two or more open loans.
SELECT copy_id, COUNT(*) AS open_loans, MIN(borrowdate) AS first_borrowdate,
       MAX(borrowdate) AS last_borrowdate
FROM borrow
WHERE actualreturndate IS NULL
GROUP BY copy_id
HAVING COUNT(*) >= 2
