-- Clean issue requests naming a unit with a row in state 2, 3 or 4.
WITH clean AS ({clean_requests}),
el AS (SELECT request_id, unnest(property_ids) AS pid FROM clean WHERE op = 'issue')
SELECT request_id, list_sort(list(DISTINCT pid)) AS blocked_ids
FROM el
WHERE EXISTS (SELECT 1 FROM property_list p WHERE p.property_id = el.pid AND p.state IN (2, 3, 4))
GROUP BY request_id
