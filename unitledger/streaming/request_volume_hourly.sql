-- Requests and raw rows per UTC hour of requested_at and operation.
WITH r AS (
    SELECT request_id, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op,
           make_timestamptz(epoch_us(requested_at) // 3600000000 * 3600000000) AS window_start
    FROM equipment_requests
)
SELECT window_start, op, CAST(count(DISTINCT request_id) AS BIGINT) AS requests, CAST(count(*) AS BIGINT) AS rows
FROM r WHERE op IN ('issue', 'return')
GROUP BY window_start, op
