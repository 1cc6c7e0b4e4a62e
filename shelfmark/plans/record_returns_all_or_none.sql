-- Loans that the return events would close, who would get their copies, and whether all may be recorded.
WITH event AS (
  SELECT DISTINCT ON (event_id) copy_id, ts FROM desk_events
  WHERE lower(rtrim(kind)) = 'return' AND copy_id IN (SELECT id FROM bookcopy)
),
times AS (SELECT copy_id, MIN(ts) AS return_ts FROM event GROUP BY copy_id),
closed AS (
  SELECT id, copy_id, member_id, return_ts FROM borrow JOIN times USING (copy_id) WHERE actualreturndate IS NULL
),
blocked AS (
  SELECT member_id FROM borrow
  WHERE actualreturndate IS NULL AND expectedreturndate < TIMESTAMP '2026-07-01 12:00:00'
    AND id NOT IN (SELECT id FROM closed)
),
free AS (
  SELECT copy_id, book_id, row_number() OVER (PARTITION BY book_id ORDER BY return_ts, copy_id) AS turn
  FROM (SELECT DISTINCT copy_id, return_ts FROM closed) JOIN bookcopy c ON c.id = copy_id
  WHERE book_id IN (SELECT id FROM book) AND EXISTS (SELECT 1 FROM librarian WHERE id IS NOT NULL)
),
members_first AS (
  SELECT book_id, member_id, reservationdate, id FROM reserve
  QUALIFY row_number() OVER (PARTITION BY book_id, member_id ORDER BY reservationdate NULLS FIRST, id) = 1
),
queue AS (
  SELECT book_id, member_id AS handed_to,
         row_number() OVER (PARTITION BY book_id ORDER BY reservationdate NULLS FIRST, id) AS turn
  FROM members_first
),
judged AS (
  SELECT closed.id AS loan_id, closed.copy_id, closed.member_id, handed_to,
         coalesce(handed_to IN (SELECT member_id FROM blocked), false) AS blocking
  FROM closed LEFT JOIN free ON free.copy_id = closed.copy_id
  LEFT JOIN queue ON queue.book_id = free.book_id AND queue.turn = free.turn
)
SELECT judged.*, NOT refused AS accepted, CASE WHEN refused THEN 50002 END AS error_code
FROM judged, (SELECT bool_or(blocking) AS refused FROM judged)
