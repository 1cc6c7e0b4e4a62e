-- Place of every reservation in its book's queue.
SELECT id, book_id, member_id,
       CAST(row_number() OVER (PARTITION BY book_id
                               ORDER BY reservationdate NULLS FIRST, id) AS INTEGER) AS position
FROM reserve
