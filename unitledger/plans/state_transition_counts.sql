-- From-state to to-state counts over valid direct edits in unit order.
WITH c AS (
    SELECT * FROM state_changes QUALIFY row_number() OVER (PARTITION BY change_id) = 1
), valid AS (
    SELECT * FROM c
    WHERE EXISTS (SELECT 1 FROM property_list p WHERE p.property_id = c.property_id)
      AND new_state IS NOT NULL
      AND (new_owner IS NULL OR EXISTS (SELECT 1 FROM employees_list e WHERE e.employee_id = c.new_owner))
), seq AS (
    SELECT property_id, new_state,
           lag(new_state) OVER (PARTITION BY property_id ORDER BY changed_at, change_id) AS prev_state,
           row_number() OVER (PARTITION BY property_id ORDER BY changed_at, change_id) AS rn
    FROM valid
), init AS (
    SELECT property_id, min(state) AS initial_state FROM property_list GROUP BY property_id
)
SELECT CASE WHEN rn = 1 THEN init.initial_state ELSE prev_state END AS from_state, new_state AS to_state,
       CAST(count(*) AS BIGINT) AS changes
FROM seq LEFT JOIN init USING (property_id)
GROUP BY 1, 2
