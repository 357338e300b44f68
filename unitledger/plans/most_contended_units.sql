-- The hundred unit ids named by the most clean requests.
WITH clean AS ({clean_requests}),
el AS (
    SELECT DISTINCT request_id, op, pid FROM (SELECT request_id, op, unnest(property_ids) AS pid FROM clean)
    WHERE pid IS NOT NULL
), counts AS (
    SELECT pid AS property_id, count(*) AS requests, count(*) FILTER (WHERE op = 'issue') AS issue_requests
    FROM el GROUP BY pid
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, property_id) AS INTEGER) AS rank, property_id,
       CAST(requests AS BIGINT) AS requests, CAST(issue_requests AS BIGINT) AS issue_requests
FROM counts
QUALIFY rank <= 100
