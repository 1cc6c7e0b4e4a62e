-- Per book with waiting reservations: queue size, members, copies, copies on the shelf, oldest wait.
SELECT w.book_id, t.title, w.waiting, w.members,
       coalesce(s.copies, 0) AS copies, coalesce(s.on_shelf, 0) AS on_shelf, w.oldest_wait
FROM (SELECT book_id, COUNT(*) AS waiting, COUNT(DISTINCT member_id) AS members,
             MIN(reservationdate) AS oldest_wait
      FROM reserve GROUP BY book_id) w
LEFT JOIN (SELECT book_id, COUNT(*) AS copies, COUNT(*) FILTER (WHERE availability) AS on_shelf
           FROM bookcopy GROUP BY book_id) s ON w.book_id = s.book_id
LEFT JOIN (SELECT id, MIN(title) AS title FROM book GROUP BY id) t ON w.book_id = t.id
ORDER BY w.waiting DESC, on_shelf, w.book_id
