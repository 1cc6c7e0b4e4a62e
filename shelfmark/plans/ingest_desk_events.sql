-- Desk events, one per event id, with canonical kind, validity and the first failing check.
WITH e AS (
  SELECT *, CASE WHEN lower(rtrim(kind)) IN ('checkout', 'return', 'reserve')
                 THEN lower(rtrim(kind)) END AS k
  FROM (SELECT DISTINCT * FROM desk_events)
),
checked AS (
  SELECT event_id, k AS kind, ts,
         CASE
           WHEN k IS NULL THEN 'bad_kind'
           WHEN (k IN ('checkout', 'reserve') AND member_id IS NULL)
             OR (k IN ('checkout', 'return') AND copy_id IS NULL)
             OR (k = 'checkout' AND employee_id IS NULL)
             OR (k = 'reserve' AND book_id IS NULL) THEN 'missing_id'
           WHEN (k IN ('checkout', 'reserve')
                 AND NOT EXISTS (SELECT 1 FROM members m WHERE m.id = e.member_id))
             OR (k IN ('checkout', 'return')
                 AND NOT EXISTS (SELECT 1 FROM bookcopy c WHERE c.id = e.copy_id))
             OR (k = 'checkout'
                 AND NOT EXISTS (SELECT 1 FROM librarian l WHERE l.id = e.employee_id))
             OR (k = 'reserve'
                 AND NOT EXISTS (SELECT 1 FROM book b WHERE b.id = e.book_id)) THEN 'unknown_id'
         END AS reason
  FROM e
)
SELECT event_id, kind, ts, reason IS NULL AS valid, reason FROM checked
