-- Inventory numbers on two or more distinct units.
SELECT inventory_number, CAST(count(DISTINCT property_id) AS BIGINT) AS units,
       list_sort(list_distinct(list(property_id))) AS property_ids
FROM property_list
WHERE inventory_number IS NOT NULL
GROUP BY inventory_number
HAVING count(DISTINCT property_id) >= 2
