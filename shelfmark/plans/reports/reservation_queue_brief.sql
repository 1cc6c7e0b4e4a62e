-- Names and dates in the queue of book 101.
SELECT m.fullname, r.reservationdate
FROM reserve r
JOIN members m ON r.member_id = m.id
WHERE r.book_id = 101
ORDER BY r.reservationdate NULLS FIRST
