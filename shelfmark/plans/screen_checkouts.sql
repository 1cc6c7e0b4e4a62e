-- Valid checkout events; a member with a stored open loan due before noon is refused.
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
)
SELECT v.event_id AS request_id, v.member_id, v.copy_id,
       NOT blocked AS accepted,
       CASE WHEN blocked THEN 50002 END AS error_code
FROM (
  SELECT v.*, EXISTS (
    SELECT 1 FROM borrow br
    WHERE br.member_id = v.member_id AND br.actualreturndate IS NULL
      AND br.expectedreturndate < TIMESTAMP '2026-07-01 12:00:00') AS blocked
  FROM valid v
  WHERE v.kind = 'checkout'
) v
