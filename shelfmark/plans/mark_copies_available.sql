-- The copy table with copies whose open loan a return event closes flagged available.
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
freed AS (
  SELECT DISTINCT br.copy_id FROM borrow br
  WHERE br.actualreturndate IS NULL
    AND br.copy_id IN (SELECT copy_id FROM valid WHERE kind = 'return')
)
SELECT bc.id, bc.book_id, bc.serialnumber,
       CASE WHEN bc.id IN (SELECT copy_id FROM freed) THEN true ELSE bc.availability END
           AS availability
FROM bookcopy bc
