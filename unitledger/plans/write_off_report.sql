-- Monthly write-offs per model from valid direct edits.
WITH c AS (
    SELECT * FROM state_changes QUALIFY row_number() OVER (PARTITION BY change_id) = 1
), valid AS (
    SELECT * FROM c
    WHERE EXISTS (SELECT 1 FROM property_list p WHERE p.property_id = c.property_id)
      AND new_state IS NOT NULL
      AND (new_owner IS NULL OR EXISTS (SELECT 1 FROM employees_list e WHERE e.employee_id = c.new_owner))
), per AS (
    SELECT DISTINCT v.change_id, v.property_id, strftime(v.changed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, p.items_id
    FROM valid v JOIN property_list p ON p.property_id = v.property_id
    WHERE v.new_state = 4
)
SELECT month, per.items_id, any_value(i.title) AS title, CAST(count(DISTINCT change_id) AS BIGINT) AS writeoffs,
       CAST(count(DISTINCT property_id) AS BIGINT) AS units
FROM per LEFT JOIN items_list i ON i.items_id = per.items_id
GROUP BY month, per.items_id
