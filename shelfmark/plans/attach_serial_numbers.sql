-- Every loan with its copy's stored serial number where the copy exists.
SELECT br.id, br.copy_id,
       CASE WHEN bc.id IS NOT NULL THEN bc.serialnumber ELSE br.serialnumber END AS serialnumber
FROM borrow br
LEFT JOIN bookcopy bc ON br.copy_id = bc.id
