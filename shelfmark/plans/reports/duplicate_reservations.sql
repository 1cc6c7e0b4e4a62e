-- Members waiting more than once for one book, with their earliest row.
SELECT book_id, member_id, COUNT(*) AS n_reservations,
       arg_min(id, (reservationdate IS NOT NULL, reservationdate, id)) AS earliest_id,
       arg_min_null(reservationdate, (reservationdate IS NOT NULL, reservationdate, id))
           AS earliest_reservationdate
FROM reserve
GROUP BY book_id, member_id
HAVING COUNT(*) >= 2
