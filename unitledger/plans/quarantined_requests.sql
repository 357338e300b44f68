-- Raw request rows the cleaned log does not carry, with the reason.
WITH r AS (
    SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op_norm FROM equipment_requests
), c AS (
    SELECT DISTINCT request_id, op_norm, employee_id, property_ids, requested_at, note FROM r
), v AS (
    SELECT request_id, count(*) AS contents, min(op_norm) AS op_norm FROM c GROUP BY request_id
), x AS (
    SELECT r.request_id, r.op, r.received_at,
           CASE WHEN v.contents > 1 THEN 'reused_id'
                WHEN v.op_norm IS NULL OR v.op_norm NOT IN ('issue', 'return') THEN 'bad_op'
                WHEN row_number() OVER (PARTITION BY r.request_id ORDER BY r.received_at, r.op NULLS FIRST) > 1 THEN 'repeat'
           END AS reason
    FROM r JOIN v USING (request_id)
)
SELECT request_id, op, received_at, reason FROM x WHERE reason IS NOT NULL
