-- Distinct titles with at least one reservation.
SELECT DISTINCT b.title
FROM reserve r
JOIN book b ON r.book_id = b.id
