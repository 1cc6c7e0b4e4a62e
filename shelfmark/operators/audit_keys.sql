-- Key problems of the nine lending tables: null and repeated primary keys, orphaned
-- references and missing required references.
WITH pk AS (
  SELECT 'category' AS t, 'id' AS c, id AS k FROM category
  UNION ALL SELECT 'book', 'id', id FROM book
  UNION ALL SELECT 'bookcopy', 'id', id FROM bookcopy
  UNION ALL SELECT 'address', 'id', id FROM address
  UNION ALL SELECT 'members', 'id', id FROM members
  UNION ALL SELECT 'librarian', 'id', id FROM librarian
  UNION ALL SELECT 'borrow', 'id', id FROM borrow
  UNION ALL SELECT 'reserve', 'id', id FROM reserve
  UNION ALL SELECT 'payment', 'paymentid', paymentid FROM payment
),
pk_problems AS (
  SELECT t, c, 'null_key' AS problem, COUNT(*) AS n FROM pk WHERE k IS NULL GROUP BY t, c
  UNION ALL
  SELECT t, c, 'duplicate_key', SUM(n) FROM (
    SELECT t, c, k, COUNT(*) AS n FROM pk WHERE k IS NOT NULL GROUP BY t, c, k HAVING COUNT(*) > 1
  ) GROUP BY t, c
),
fk AS (
  SELECT 'book' AS t, 'category_id' AS c, category_id AS k, 'category' AS parent, false AS required FROM book
  UNION ALL SELECT 'bookcopy', 'book_id', book_id, 'book', true FROM bookcopy
  UNION ALL SELECT 'reserve', 'book_id', book_id, 'book', true FROM reserve
  UNION ALL SELECT 'members', 'address_id', address_id, 'address', false FROM members
  UNION ALL SELECT 'borrow', 'copy_id', copy_id, 'bookcopy', true FROM borrow
  UNION ALL SELECT 'borrow', 'member_id', member_id, 'members', true FROM borrow
  UNION ALL SELECT 'reserve', 'member_id', member_id, 'members', true FROM reserve
  UNION ALL SELECT 'borrow', 'employee_id', employee_id, 'librarian', true FROM borrow
  UNION ALL SELECT 'payment', 'employeeid', employeeid, 'librarian', true FROM payment
  UNION ALL SELECT 'payment', 'borrowingid', borrowingid, 'borrow', true FROM payment
),
fk_problems AS (
  SELECT t, c, 'orphan' AS problem, COUNT(*) AS n FROM fk
  WHERE k IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM pk WHERE pk.t = fk.parent AND pk.k = fk.k)
  GROUP BY t, c
  UNION ALL
  SELECT t, c, 'null_reference', COUNT(*) FROM fk WHERE k IS NULL AND required GROUP BY t, c
)
SELECT t AS table_name, c AS key_column, problem, CAST(n AS BIGINT) AS n_rows
FROM (SELECT * FROM pk_problems UNION ALL SELECT * FROM fk_problems)
WHERE n > 0
