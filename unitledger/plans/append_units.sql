-- Lines of accepted unit batches with new unit keys and inventory numbers.
WITH bad AS (
    SELECT DISTINCT arrival_batch FROM unit_arrivals a
    WHERE items_id IS NULL OR consignment_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM items_list i WHERE i.items_id = a.items_id)
       OR NOT EXISTS (SELECT 1 FROM consignment c WHERE c.consignment_id = a.consignment_id)
       OR (employee_owner IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees_list e WHERE e.employee_id = a.employee_owner))
), ok AS (
    SELECT *, row_number() OVER (ORDER BY arrival_batch, line_no) AS n
    FROM unit_arrivals WHERE arrival_batch NOT IN (SELECT arrival_batch FROM bad)
)
SELECT (SELECT COALESCE(max(property_id), 0) FROM property_list) + n AS property_id,
       items_id, consignment_id,
       (SELECT COALESCE(max(inventory_number), 0) FROM property_list) + n AS inventory_number,
       employee_owner, CAST(1 AS BIGINT) AS state, arrival_batch, line_no
FROM ok
