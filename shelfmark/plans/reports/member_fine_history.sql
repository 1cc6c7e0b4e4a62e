-- Charges per member and calendar year of the loan's return: billed, paid and owed.
SELECT br.member_id, CAST(year(br.actualreturndate) AS INTEGER) AS year,
       COUNT(*) AS charges,
       CAST(SUM(p.totalamount) AS DECIMAL(20,2)) AS billed,
       CAST(SUM(CASE WHEN p.status THEN p.totalamount END) AS DECIMAL(20,2)) AS paid,
       CAST(SUM(CASE WHEN NOT p.status THEN p.totalamount END) AS DECIMAL(20,2)) AS outstanding
FROM payment p
JOIN borrow br ON p.borrowingid = br.id
GROUP BY br.member_id, year(br.actualreturndate)
ORDER BY br.member_id, year DESC NULLS LAST
