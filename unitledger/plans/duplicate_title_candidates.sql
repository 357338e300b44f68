-- Catalogue titles equal after NFC, lower case, trim and collapsed spaces.
SELECT norm_title, list_sort(list(items_id)) AS items_ids, list_sort(list_distinct(list(title))) AS titles FROM (
    SELECT items_id, title, trim(regexp_replace(lower(nfc_normalize(title)), '\s+', ' ', 'g')) AS norm_title
    FROM items_list WHERE title IS NOT NULL
) GROUP BY norm_title HAVING count(*) >= 2
