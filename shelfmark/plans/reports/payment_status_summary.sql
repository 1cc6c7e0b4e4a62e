-- Charges grouped on the raw paid flag.
SELECT CASE WHEN status THEN 'Paid' ELSE 'Unpaid' END AS payment_status,
       COUNT(*) AS payment_count,
       CAST(SUM(totalamount) AS DECIMAL(20,2)) AS total_amount
FROM payment
GROUP BY status
