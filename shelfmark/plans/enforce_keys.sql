-- Rows with a reference that has no parent, or only parents that are rejected themselves.
WITH book_bad AS (
  SELECT id, 'category_id' AS col, 'orphan' AS cause FROM book
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM category WHERE id IS NOT NULL)
),
members_bad AS (
  SELECT id, 'address_id' AS col, 'orphan' AS cause FROM members
  WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT id FROM address WHERE id IS NOT NULL)
),
book_ok AS (
  SELECT id FROM book WHERE category_id IS NULL OR category_id IN (SELECT id FROM category)
),
members_ok AS (
  SELECT id FROM members WHERE address_id IS NULL OR address_id IN (SELECT id FROM address)
),
bookcopy_bad AS (
  SELECT c.id, 'book_id' AS col,
         CASE WHEN EXISTS (SELECT 1 FROM book b WHERE b.id = c.book_id) THEN 'parent_rejected' ELSE 'orphan' END AS cause
  FROM bookcopy c WHERE book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM book_ok b WHERE b.id = c.book_id)
),
bookcopy_ok AS (
  SELECT id FROM bookcopy c WHERE book_id IS NULL OR EXISTS (SELECT 1 FROM book_ok b WHERE b.id = c.book_id)
),
reserve_bad AS (
  SELECT r.id, 'book_id' AS col,
         CASE WHEN EXISTS (SELECT 1 FROM book b WHERE b.id = r.book_id) THEN 'parent_rejected' ELSE 'orphan' END AS cause
  FROM reserve r WHERE book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM book_ok b WHERE b.id = r.book_id)
  UNION ALL
  SELECT r.id, 'member_id',
         CASE WHEN EXISTS (SELECT 1 FROM members m WHERE m.id = r.member_id) THEN 'parent_rejected' ELSE 'orphan' END
  FROM reserve r WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members_ok m WHERE m.id = r.member_id)
),
borrow_bad AS (
  SELECT l.id, 'copy_id' AS col,
         CASE WHEN EXISTS (SELECT 1 FROM bookcopy c WHERE c.id = l.copy_id) THEN 'parent_rejected' ELSE 'orphan' END AS cause
  FROM borrow l WHERE copy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookcopy_ok c WHERE c.id = l.copy_id)
  UNION ALL
  SELECT l.id, 'member_id',
         CASE WHEN EXISTS (SELECT 1 FROM members m WHERE m.id = l.member_id) THEN 'parent_rejected' ELSE 'orphan' END
  FROM borrow l WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members_ok m WHERE m.id = l.member_id)
  UNION ALL
  SELECT l.id, 'employee_id', 'orphan' FROM borrow l
  WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM librarian s WHERE s.id = l.employee_id)
),
borrow_ok AS (
  SELECT id FROM borrow l
  WHERE (copy_id IS NULL OR EXISTS (SELECT 1 FROM bookcopy_ok c WHERE c.id = l.copy_id))
    AND (member_id IS NULL OR EXISTS (SELECT 1 FROM members_ok m WHERE m.id = l.member_id))
    AND (employee_id IS NULL OR EXISTS (SELECT 1 FROM librarian s WHERE s.id = l.employee_id))
),
payment_bad AS (
  SELECT p.paymentid AS id, 'borrowingid' AS col,
         CASE WHEN EXISTS (SELECT 1 FROM borrow l WHERE l.id = p.borrowingid) THEN 'parent_rejected' ELSE 'orphan' END AS cause
  FROM payment p WHERE borrowingid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM borrow_ok l WHERE l.id = p.borrowingid)
  UNION ALL
  SELECT p.paymentid, 'employeeid', 'orphan' FROM payment p
  WHERE employeeid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM librarian s WHERE s.id = p.employeeid)
)
SELECT 'book' AS table_name, id AS row_id, col AS key_column, cause FROM book_bad
UNION ALL SELECT 'members', * FROM members_bad
UNION ALL SELECT 'bookcopy', * FROM bookcopy_bad
UNION ALL SELECT 'reserve', * FROM reserve_bad
UNION ALL SELECT 'borrow', * FROM borrow_bad
UNION ALL SELECT 'payment', * FROM payment_bad
