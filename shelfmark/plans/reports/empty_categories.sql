-- Categories without books.
SELECT c.id, c.name
FROM category c
LEFT JOIN book b ON c.id = b.category_id
WHERE b.id IS NULL
