-- Units whose latest valid edit sent them to repair more than 30 days before 2026-01-01.
WITH c AS (
    SELECT * FROM state_changes QUALIFY row_number() OVER (PARTITION BY change_id) = 1
), valid AS (
    SELECT * FROM c
    WHERE EXISTS (SELECT 1 FROM property_list p WHERE p.property_id = c.property_id)
      AND new_state IS NOT NULL
      AND (new_owner IS NULL OR EXISTS (SELECT 1 FROM employees_list e WHERE e.employee_id = c.new_owner))
), win AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY changed_at DESC, change_id DESC) = 1
), late AS (
    SELECT w.property_id, w.changed_at,
           (SELECT min(items_id) FROM property_list p WHERE p.property_id = w.property_id) AS items_id
    FROM win w
    WHERE new_state = 3
      AND epoch_us(changed_at) < epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - 30 * 86400000000
)
SELECT late.property_id, i.title, late.changed_at AS repair_since,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(late.changed_at)) / 86400000000) AS BIGINT)
           AS days_in_repair
FROM late LEFT JOIN items_list i ON i.items_id = late.items_id
