-- Members registered in the calendar year of the reporting instant.
SELECT *
FROM members
WHERE dateofregistration >= TIMESTAMP '2026-01-01 00:00:00'
  AND dateofregistration < TIMESTAMP '2027-01-01 00:00:00'
