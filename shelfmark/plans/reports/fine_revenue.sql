-- Fine income over paid charges.
SELECT CAST(SUM(fineamount) AS DECIMAL(20,2)) AS total_fine_revenue
FROM payment
WHERE status
