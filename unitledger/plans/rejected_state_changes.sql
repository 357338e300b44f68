-- Direct edits the merge ignores, with the first reason that applies.
WITH c AS (
    SELECT * FROM state_changes QUALIFY row_number() OVER (PARTITION BY change_id) = 1
), r AS (
    SELECT change_id, property_id, changed_at,
           CASE WHEN NOT EXISTS (SELECT 1 FROM property_list p WHERE p.property_id = c.property_id) THEN 'no_unit'
                WHEN new_state IS NULL THEN 'null_state'
                WHEN new_owner IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees_list e WHERE e.employee_id = c.new_owner)
                    THEN 'unknown_owner'
           END AS reason
    FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL
