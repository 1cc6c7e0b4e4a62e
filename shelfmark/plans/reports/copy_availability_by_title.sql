-- All copies of the editions titled 'The Salt Road'.
SELECT b.title, bc.serialnumber, bc.availability
FROM book b
JOIN bookcopy bc ON b.id = bc.book_id
WHERE lower(rtrim(b.title)) = lower(rtrim('The Salt Road'))
