-- Distinct direct edits per UTC day and new state, with those that arrived more than six hours late.
WITH c AS (
    SELECT * FROM state_changes QUALIFY row_number() OVER (PARTITION BY change_id) = 1
)
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, new_state,
       CAST(count(*) AS BIGINT) AS changes,
       CAST(count(DISTINCT property_id) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > 21600000000) AS BIGINT) AS late
FROM c GROUP BY 1, 2
