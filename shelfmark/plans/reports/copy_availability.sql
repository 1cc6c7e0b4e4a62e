-- Every copy of an existing book with its stored shelf flag.
SELECT b.title, bc.serialnumber, bc.availability
FROM book b
JOIN bookcopy bc ON b.id = bc.book_id
