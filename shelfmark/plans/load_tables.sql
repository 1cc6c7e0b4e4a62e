-- Rows of each of the ten lending tables.
SELECT 'category' AS table_name, COUNT(*) AS n_rows FROM category
UNION ALL SELECT 'book', COUNT(*) FROM book
UNION ALL SELECT 'bookcopy', COUNT(*) FROM bookcopy
UNION ALL SELECT 'address', COUNT(*) FROM address
UNION ALL SELECT 'members', COUNT(*) FROM members
UNION ALL SELECT 'librarian', COUNT(*) FROM librarian
UNION ALL SELECT 'borrow', COUNT(*) FROM borrow
UNION ALL SELECT 'reserve', COUNT(*) FROM reserve
UNION ALL SELECT 'payment', COUNT(*) FROM payment
UNION ALL SELECT 'desk_events', COUNT(*) FROM desk_events
