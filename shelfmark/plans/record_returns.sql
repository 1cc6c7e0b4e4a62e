-- Loans closed by valid return events, with the late-return charge each one gets.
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
closed AS (
  SELECT br.*, t.return_ts FROM borrow br JOIN times t ON br.copy_id = t.copy_id
  WHERE br.actualreturndate IS NULL
),
priced AS (
  SELECT c.*, b.id AS known_book, b.priceperday,
         c.return_ts > c.expectedreturndate
           AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.borrowingid = c.id)
           AND b.id IS NOT NULL AS billable
  FROM closed c
  LEFT JOIN bookcopy bc ON c.copy_id = bc.id
  LEFT JOIN book b ON bc.book_id = b.id
)
SELECT id AS loan_id, copy_id, member_id, return_ts AS actualreturndate,
       coalesce(billable, false) AS billed,
       CASE WHEN billable THEN CAST(date_diff('day', CAST(borrowdate AS DATE),
            CAST(return_ts AS DATE)) * priceperday AS DECIMAL(10,2)) END AS amount,
       CASE WHEN billable THEN CAST(date_diff('day', CAST(expectedreturndate AS DATE),
            CAST(return_ts AS DATE)) * 5.00 AS DECIMAL(10,2)) END AS fineamount,
       CASE WHEN billable THEN CAST(date_diff('day', CAST(borrowdate AS DATE),
            CAST(return_ts AS DATE)) * priceperday + date_diff('day',
            CAST(expectedreturndate AS DATE), CAST(return_ts AS DATE)) * 5.00
            AS DECIMAL(10,2)) END AS totalamount
FROM priced
