-- All register rules at once, one row per violation group.
WITH nn AS (
    SELECT 'consignment' AS t, 'consignment_id' AS k, count(*) FILTER (WHERE consignment_id IS NULL) AS n FROM consignment
    UNION ALL SELECT 'consignment', 'number_consignment', count(*) FILTER (WHERE number_consignment IS NULL) FROM consignment
    UNION ALL SELECT 'consignment', 'receipt_date', count(*) FILTER (WHERE receipt_date IS NULL) FROM consignment
    UNION ALL SELECT 'employees_list', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM employees_list
    UNION ALL SELECT 'employees_list', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM employees_list
    UNION ALL SELECT 'employees_list', 'department', count(*) FILTER (WHERE department IS NULL) FROM employees_list
    UNION ALL SELECT 'items_list', 'items_id', count(*) FILTER (WHERE items_id IS NULL) FROM items_list
    UNION ALL SELECT 'items_list', 'title', count(*) FILTER (WHERE title IS NULL) FROM items_list
    UNION ALL SELECT 'property_list', 'property_id', count(*) FILTER (WHERE property_id IS NULL) FROM property_list
    UNION ALL SELECT 'property_list', 'items_id', count(*) FILTER (WHERE items_id IS NULL) FROM property_list
    UNION ALL SELECT 'property_list', 'consignment_id', count(*) FILTER (WHERE consignment_id IS NULL) FROM property_list
    UNION ALL SELECT 'property_list', 'inventory_number', count(*) FILTER (WHERE inventory_number IS NULL) FROM property_list
    UNION ALL SELECT 'property_list', 'state', count(*) FILTER (WHERE state IS NULL) FROM property_list
), pk AS (
    SELECT 'items_list' AS t, CAST(items_id AS VARCHAR) AS k, count(*) AS n FROM items_list WHERE items_id IS NOT NULL GROUP BY items_id HAVING count(*) >= 2
    UNION ALL SELECT 'employees_list', CAST(employee_id AS VARCHAR), count(*) FROM employees_list WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) >= 2
    UNION ALL SELECT 'consignment', CAST(consignment_id AS VARCHAR), count(*) FROM consignment WHERE consignment_id IS NOT NULL GROUP BY consignment_id HAVING count(*) >= 2
    UNION ALL SELECT 'property_list', CAST(property_id AS VARCHAR), count(*) FROM property_list WHERE property_id IS NOT NULL GROUP BY property_id HAVING count(*) >= 2
), fk AS (
    SELECT 'items_id' AS k, count(*) AS n FROM property_list p
    WHERE items_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM items_list i WHERE i.items_id = p.items_id)
    UNION ALL SELECT 'consignment_id', count(*) FROM property_list p
    WHERE consignment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM consignment c WHERE c.consignment_id = p.consignment_id)
    UNION ALL SELECT 'employee_owner', count(*) FROM property_list p
    WHERE employee_owner IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees_list e WHERE e.employee_id = p.employee_owner)
)
SELECT t AS table_name, 'not_null' AS rule, k AS key, CAST(n AS BIGINT) AS row_count FROM nn WHERE n > 0
UNION ALL SELECT t, 'primary_key', k, CAST(n AS BIGINT) FROM pk
UNION ALL SELECT 'items_list', 'unique_title', title, CAST(count(*) AS BIGINT) FROM items_list
    WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
UNION ALL SELECT 'employees_list', 'unique_employee',
    full_name || chr(9) || strftime(birth_date, '%Y-%m-%d') || chr(9) || department, CAST(count(*) AS BIGINT)
    FROM employees_list WHERE full_name IS NOT NULL AND birth_date IS NOT NULL AND department IS NOT NULL
    GROUP BY full_name, birth_date, department HAVING count(*) >= 2
UNION ALL SELECT 'property_list', 'foreign_key', k, CAST(n AS BIGINT) FROM fk WHERE n > 0
