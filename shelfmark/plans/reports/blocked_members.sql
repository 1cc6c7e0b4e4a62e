-- Members holding an open loan due before the reporting instant.
SELECT o.member_id, m.fullname, o.overdue_loans, o.oldest_due
FROM (SELECT member_id, COUNT(*) AS overdue_loans, MIN(expectedreturndate) AS oldest_due
      FROM borrow
      WHERE actualreturndate IS NULL
        AND expectedreturndate < TIMESTAMP '2026-07-01 12:00:00'
      GROUP BY member_id) o
LEFT JOIN (SELECT id, MIN(fullname) AS fullname FROM members GROUP BY id) m
       ON o.member_id = m.id
