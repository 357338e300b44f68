-- Units per (title, year of receipt) with free units.
SELECT i.title, CAST(year(c.receipt_date) AS INTEGER) AS receipt_year,
       CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE p.state = 1) AS BIGINT) AS free_cnt
FROM property_list p
JOIN items_list i ON p.items_id = i.items_id
JOIN consignment c ON c.consignment_id = p.consignment_id
GROUP BY i.title, year(c.receipt_date)
