-- Row count of each register table.
SELECT 'items_list' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM items_list
UNION ALL SELECT 'employees_list', CAST(count(*) AS BIGINT) FROM employees_list
UNION ALL SELECT 'consignment', CAST(count(*) AS BIGINT) FROM consignment
UNION ALL SELECT 'property_list', CAST(count(*) AS BIGINT) FROM property_list
