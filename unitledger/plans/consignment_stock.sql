-- Per delivery note: units, free units, distinct models.
SELECT c.consignment_id, c.number_consignment, c.receipt_date,
       CAST(count(p.consignment_id) AS BIGINT) AS units,
       CAST(count(p.consignment_id) FILTER (WHERE p.state = 1) AS BIGINT) AS free_cnt,
       CAST(count(DISTINCT p.items_id) AS BIGINT) AS distinct_items
FROM consignment c
LEFT JOIN property_list p ON p.consignment_id = c.consignment_id
GROUP BY c.consignment_id, c.number_consignment, c.receipt_date
