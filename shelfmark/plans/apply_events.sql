-- Outcome of every valid desk event applied as one batch: reservations, returns, checkouts.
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
returned_copies AS (SELECT DISTINCT copy_id FROM valid WHERE kind = 'return')
SELECT event_id, kind,
       CASE kind
         WHEN 'reserve' THEN
           CASE WHEN event_id IN (SELECT id FROM reserve) THEN 'duplicate' ELSE 'queued' END
         WHEN 'return' THEN
           CASE WHEN EXISTS (SELECT 1 FROM borrow br WHERE br.copy_id = v.copy_id
                             AND br.actualreturndate IS NULL)
                THEN 'closed' ELSE 'no_open_loan' END
         ELSE
           CASE WHEN EXISTS (SELECT 1 FROM borrow br
                             WHERE br.member_id = v.member_id AND br.actualreturndate IS NULL
                               AND br.expectedreturndate < TIMESTAMP '2026-07-01 12:00:00'
                               AND br.copy_id NOT IN (SELECT copy_id FROM returned_copies))
                THEN 'rejected' ELSE 'accepted' END
       END AS outcome
FROM valid v
