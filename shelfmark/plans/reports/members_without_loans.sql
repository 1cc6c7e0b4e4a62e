-- Members who never borrowed.
SELECT m.*
FROM members m
WHERE NOT EXISTS (SELECT 1 FROM borrow br WHERE br.member_id = m.id)
