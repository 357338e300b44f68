-- Units after the latest valid direct edit per unit.
WITH c AS (
    SELECT * FROM state_changes QUALIFY row_number() OVER (PARTITION BY change_id) = 1
), valid AS (
    SELECT * FROM c
    WHERE EXISTS (SELECT 1 FROM property_list p WHERE p.property_id = c.property_id)
      AND new_state IS NOT NULL
      AND (new_owner IS NULL OR EXISTS (SELECT 1 FROM employees_list e WHERE e.employee_id = c.new_owner))
), win AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT p.property_id, p.items_id, p.consignment_id, p.inventory_number,
       CASE WHEN w.property_id IS NOT NULL THEN w.new_owner ELSE p.employee_owner END AS employee_owner,
       CASE WHEN w.property_id IS NOT NULL THEN w.new_state ELSE p.state END AS state
FROM property_list p LEFT JOIN win w ON w.property_id = p.property_id
