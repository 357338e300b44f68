-- Required register columns holding NULLs.
SELECT * FROM (
    SELECT 'consignment' AS table_name, 'consignment_id' AS column_name, CAST(count(*) FILTER (WHERE consignment_id IS NULL) AS BIGINT) AS null_rows FROM consignment
    UNION ALL SELECT 'consignment', 'number_consignment', CAST(count(*) FILTER (WHERE number_consignment IS NULL) AS BIGINT) FROM consignment
    UNION ALL SELECT 'consignment', 'receipt_date', CAST(count(*) FILTER (WHERE receipt_date IS NULL) AS BIGINT) FROM consignment
    UNION ALL SELECT 'employees_list', 'employee_id', CAST(count(*) FILTER (WHERE employee_id IS NULL) AS BIGINT) FROM employees_list
    UNION ALL SELECT 'employees_list', 'full_name', CAST(count(*) FILTER (WHERE full_name IS NULL) AS BIGINT) FROM employees_list
    UNION ALL SELECT 'employees_list', 'department', CAST(count(*) FILTER (WHERE department IS NULL) AS BIGINT) FROM employees_list
    UNION ALL SELECT 'items_list', 'items_id', CAST(count(*) FILTER (WHERE items_id IS NULL) AS BIGINT) FROM items_list
    UNION ALL SELECT 'items_list', 'title', CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) FROM items_list
    UNION ALL SELECT 'property_list', 'property_id', CAST(count(*) FILTER (WHERE property_id IS NULL) AS BIGINT) FROM property_list
    UNION ALL SELECT 'property_list', 'items_id', CAST(count(*) FILTER (WHERE items_id IS NULL) AS BIGINT) FROM property_list
    UNION ALL SELECT 'property_list', 'consignment_id', CAST(count(*) FILTER (WHERE consignment_id IS NULL) AS BIGINT) FROM property_list
    UNION ALL SELECT 'property_list', 'inventory_number', CAST(count(*) FILTER (WHERE inventory_number IS NULL) AS BIGINT) FROM property_list
    UNION ALL SELECT 'property_list', 'state', CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) FROM property_list
) WHERE null_rows > 0
