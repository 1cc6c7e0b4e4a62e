-- What happens to every inactive member, and the address that goes with an erased one.
WITH judged AS (
  SELECT id, address_id,
         CASE WHEN EXISTS (SELECT 1 FROM borrow b WHERE b.member_id = m.id AND b.actualreturndate IS NULL) THEN 'open_loan'
              WHEN EXISTS (SELECT 1 FROM borrow b JOIN payment p ON p.borrowingid = b.id
                           WHERE b.member_id = m.id AND p.status IS NOT TRUE) THEN 'unpaid_charge'
              WHEN EXISTS (SELECT 1 FROM reserve r WHERE r.member_id = m.id) THEN 'waiting'
              ELSE 'erased' END AS outcome
  FROM members m WHERE status = false
)
SELECT id AS member_id, outcome,
       CASE WHEN outcome = 'erased' AND EXISTS (SELECT 1 FROM address a WHERE a.id = j.address_id)
             AND NOT EXISTS (SELECT 1 FROM members m WHERE m.address_id = j.address_id AND (m.status IS NOT FALSE
                             OR m.id NOT IN (SELECT id FROM judged WHERE outcome = 'erased')))
            THEN address_id END AS removed_address_id
FROM judged j
