-- Returned copies handed to the earliest eligible reservers of their books.
WITH valid AS (
  SELECT event_id, k AS kind, ts, member_id, copy_id, book_id, employee_id
  FROM (SELECT DISTINCT *,
               CASE WHEN lower(rtrim(kind)) IN ('checkout', 'return', 'reserve')
                    THEN lower(rtrim(kind)) END AS k
        FROM desk_events) e
  WHERE k IS NOT NULL
    AND NOT (k IN ('checkout', 'reserve') AND (member_id IS NULL
             OR NOT EXISTS (SELECT 1 FROM members m WHERE m.id = e.member_id)))
    AND NOT (k IN ('checkout', 'return') AND (copy_id IS NULL
             OR NOT EXISTS (SELECT 1 FROM bookcopy c WHERE c.id = e.copy_id)))
    AND NOT (k = 'checkout' AND (employee_id IS NULL
             OR NOT EXISTS (SELECT 1 FROM librarian l WHERE l.id = e.employee_id)))
    AND NOT (k = 'reserve' AND (book_id IS NULL
             OR NOT EXISTS (SELECT 1 FROM book b WHERE b.id = e.book_id)))
),
times AS (SELECT copy_id, MIN(ts) AS return_ts FROM valid WHERE kind = 'return' GROUP BY copy_id),
returned AS (
  SELECT t.copy_id, t.return_ts, bc.book_id
  FROM times t
  JOIN bookcopy bc ON t.copy_id = bc.id
  JOIN book b ON bc.book_id = b.id
  WHERE EXISTS (SELECT 1 FROM borrow br
                WHERE br.copy_id = t.copy_id AND br.actualreturndate IS NULL)
),
blocked AS (
  SELECT DISTINCT member_id FROM borrow
  WHERE actualreturndate IS NULL AND expectedreturndate < TIMESTAMP '2026-07-01 12:00:00'
    AND copy_id NOT IN (SELECT copy_id FROM times)
),
heads AS (
  SELECT book_id, member_id,
         arg_min(id, (reservationdate IS NOT NULL, reservationdate, id)) AS reservation_id,
         arg_min_null(reservationdate, (reservationdate IS NOT NULL, reservationdate, id))
             AS reservationdate
  FROM reserve GROUP BY book_id, member_id
),
queue AS (
  SELECT *, row_number() OVER (PARTITION BY book_id
                               ORDER BY reservationdate NULLS FIRST, reservation_id) AS rk
  FROM heads WHERE member_id NOT IN (SELECT member_id FROM blocked)
),
copies AS (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY return_ts, copy_id) AS rk
  FROM returned
)
SELECT c.copy_id, c.book_id, q.member_id, q.reservation_id,
       (SELECT MIN(id) FROM librarian) AS employee_id,
       TIMESTAMP '2026-07-01 12:00:00' AS borrowdate,
       TIMESTAMP '2026-07-01 12:00:00' + INTERVAL 14 DAY AS expectedreturndate
FROM copies c JOIN queue q ON c.book_id = q.book_id AND c.rk = q.rk
WHERE (SELECT MIN(id) FROM librarian) IS NOT NULL
