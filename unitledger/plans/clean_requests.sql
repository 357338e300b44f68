-- The cleaned request log: one row per id with a single content and a known operation.
WITH r AS (
    SELECT request_id, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op, employee_id, property_ids,
           requested_at, note, received_at
    FROM equipment_requests
), c AS (
    SELECT request_id, op, employee_id, property_ids, requested_at, note, min(received_at) AS received_at
    FROM r GROUP BY request_id, op, employee_id, property_ids, requested_at, note
), k AS (
    SELECT request_id FROM c GROUP BY request_id HAVING count(*) = 1
)
SELECT c.request_id, c.op, c.employee_id, c.property_ids, c.requested_at, c.received_at
FROM c JOIN k USING (request_id)
WHERE c.op IN ('issue', 'return')
