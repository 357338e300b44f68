-- The statistics view queried through SQL views; the same rows as the statistics report.
SELECT i.title AS equp,
       CAST(count(*) AS BIGINT) AS total_cnt,
       CAST(count(*) FILTER (WHERE p.state = 1) AS BIGINT) AS free_cnt,
       CAST(count(*) - count(*) FILTER (WHERE p.state = 1) AS BIGINT) AS busy_cnt
FROM property_list p
JOIN items_list i ON p.items_id = i.items_id
JOIN consignment c ON c.consignment_id = p.consignment_id
GROUP BY i.title
