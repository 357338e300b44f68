-- Units of the register once incomplete rows, duplicates and dangling references are gone.
WITH items AS (
    SELECT items_id, min(items_id) OVER (PARTITION BY title) AS kept
    FROM items_list WHERE items_id IS NOT NULL AND title IS NOT NULL
), staff AS (
    SELECT employee_id, CASE WHEN birth_date IS NULL THEN employee_id
        ELSE min(employee_id) OVER (PARTITION BY full_name, birth_date, department) END AS kept
    FROM employees_list WHERE employee_id IS NOT NULL AND full_name IS NOT NULL AND department IS NOT NULL
), notes AS (
    SELECT DISTINCT consignment_id FROM consignment
    WHERE consignment_id IS NOT NULL AND number_consignment IS NOT NULL AND receipt_date IS NOT NULL
), units AS (
    SELECT DISTINCT p.property_id, i.kept AS items_id, p.consignment_id, p.inventory_number,
        s.kept AS employee_owner, p.state
    FROM property_list p
    JOIN items i ON i.items_id = p.items_id
    JOIN notes n ON n.consignment_id = p.consignment_id
    LEFT JOIN staff s ON s.employee_id = p.employee_owner
    WHERE p.property_id IS NOT NULL AND p.inventory_number IS NOT NULL AND p.state IS NOT NULL
        AND (p.employee_owner IS NULL OR s.employee_id IS NOT NULL)
)
SELECT * FROM units QUALIFY count(*) OVER (PARTITION BY property_id) = 1
