-- Unknown or NULL listed elements per clean request, in listed order.
WITH clean AS ({clean_requests}),
el AS (
    SELECT request_id, op, unnest(property_ids) AS pid, unnest(range(1, len(property_ids) + 1)) AS pos FROM clean
)
SELECT request_id, any_value(op) AS op, list(pid ORDER BY pos) AS missing_ids
FROM el
WHERE pid IS NULL OR NOT EXISTS (SELECT 1 FROM property_list p WHERE p.property_id = el.pid)
GROUP BY request_id
