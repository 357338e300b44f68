-- Key values on two or more rows, with rows and distinct rows.
WITH e AS (SELECT employee_id AS k, count(*) AS n FROM employees_list WHERE employee_id IS NOT NULL GROUP BY employee_id, full_name, birth_date, department),
     c AS (SELECT consignment_id AS k, count(*) AS n FROM consignment WHERE consignment_id IS NOT NULL GROUP BY consignment_id, number_consignment, receipt_date),
     p AS (SELECT property_id AS k, count(*) AS n FROM property_list WHERE property_id IS NOT NULL GROUP BY property_id, items_id, consignment_id, inventory_number, employee_owner, state),
     i2 AS (SELECT items_id AS k, count(*) AS n FROM items_list WHERE items_id IS NOT NULL GROUP BY items_id, title)
SELECT 'items_list' AS table_name, k AS key_value, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows FROM i2 GROUP BY k HAVING sum(n) >= 2
UNION ALL SELECT 'employees_list', k, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT) FROM e GROUP BY k HAVING sum(n) >= 2
UNION ALL SELECT 'consignment', k, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT) FROM c GROUP BY k HAVING sum(n) >= 2
UNION ALL SELECT 'property_list', k, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT) FROM p GROUP BY k HAVING sum(n) >= 2
