-- The ten books that share the most borrowers with each book.
WITH reading AS (
  SELECT DISTINCT member_id, book.id AS book_id
  FROM borrow JOIN bookcopy ON copy_id = bookcopy.id JOIN book ON book_id = book.id
  WHERE member_id IS NOT NULL
),
together AS (
  SELECT one.book_id, two.book_id AS companion_id, COUNT(*) AS shared
  FROM reading one JOIN reading two ON one.member_id = two.member_id AND one.book_id <> two.book_id
  GROUP BY ALL HAVING COUNT(*) >= 2
)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY shared DESC, companion_id) AS place,
       companion_id, shared
FROM together QUALIFY place <= 10
