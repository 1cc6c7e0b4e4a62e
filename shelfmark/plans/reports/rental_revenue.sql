-- Rental income over paid charges.
SELECT CAST(SUM(amount) AS DECIMAL(20,2)) AS total_borrowing_revenue
FROM payment
WHERE status
