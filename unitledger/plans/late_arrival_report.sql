-- Per UTC day of requested_at: rows, rows more than an hour late, largest delay in whole seconds.
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS BIGINT) AS late_rows,
       CAST(floor(max(epoch_us(received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS max_delay_s
FROM equipment_requests
GROUP BY 1
