-- Copies whose stored shelf flag is null or disagrees with their open loans.
SELECT copy_id, stored_availability, open_loans, expected_availability
FROM (
  SELECT bc.id AS copy_id, bc.availability AS stored_availability,
         (SELECT COUNT(*) FROM borrow br
          WHERE br.copy_id = bc.id AND br.actualreturndate IS NULL) AS open_loans
  FROM bookcopy bc
) x, LATERAL (SELECT x.open_loans = 0 AS expected_availability) e
WHERE stored_availability IS NULL OR stored_availability <> expected_availability
