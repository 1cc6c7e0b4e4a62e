-- Number of category rows.
SELECT COUNT(*) AS total_categories FROM category
