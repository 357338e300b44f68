-- Repairs started and finished per model, with durations in days.
WITH c AS (
    SELECT * FROM state_changes QUALIFY row_number() OVER (PARTITION BY change_id) = 1
), valid AS (
    SELECT * FROM c
    WHERE EXISTS (SELECT 1 FROM property_list p WHERE p.property_id = c.property_id)
      AND new_state IS NOT NULL
      AND (new_owner IS NULL OR EXISTS (SELECT 1 FROM employees_list e WHERE e.employee_id = c.new_owner))
), seq AS (
    SELECT property_id, new_state, changed_at,
           lead(changed_at) OVER (PARTITION BY property_id ORDER BY changed_at, change_id) AS next_at
    FROM valid
), rep AS (
    SELECT s.*, (epoch_us(next_at) - epoch_us(changed_at)) / 86400000000.0 AS days,
           (SELECT min(items_id) FROM property_list p WHERE p.property_id = s.property_id) AS items_id
    FROM seq s WHERE new_state = 3
)
SELECT rep.items_id, any_value(i.title) AS title, CAST(count(*) AS BIGINT) AS repairs,
       CAST(count(next_at) AS BIGINT) AS finished, avg(days) AS avg_days, max(days) AS max_days
FROM rep LEFT JOIN items_list i ON i.items_id = rep.items_id
GROUP BY rep.items_id
