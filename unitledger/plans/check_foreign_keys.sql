-- Unit rows with a reference to a missing model, note or holder.
SELECT property_id, 'items_id' AS fk_column, items_id AS missing_value FROM property_list p
WHERE items_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM items_list i WHERE i.items_id = p.items_id)
UNION ALL
SELECT property_id, 'consignment_id', consignment_id FROM property_list p
WHERE consignment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM consignment c WHERE c.consignment_id = p.consignment_id)
UNION ALL
SELECT property_id, 'employee_owner', employee_owner FROM property_list p
WHERE employee_owner IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees_list e WHERE e.employee_id = p.employee_owner)
