-- Non-NULL titles on two or more catalogue rows.
SELECT title, list_sort(list(items_id)) AS items_ids, CAST(count(*) AS BIGINT) AS rows
FROM items_list WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
