-- Lines of accepted employee batches, batches judged in order against earlier accepted ones.
WITH RECURSIVE lines AS (
    SELECT *, full_name IS NOT NULL AND birth_date IS NOT NULL AND department IS NOT NULL AS dated,
           to_json(struct_pack(n := full_name, b := birth_date, d := department)) AS k
    FROM employee_arrivals
), pre AS (
    SELECT arrival_batch,
           bool_or(full_name IS NULL OR department IS NULL) AS r_null,
           bool_or(dated AND (
               EXISTS (SELECT 1 FROM employees_list e WHERE e.full_name = l.full_name AND e.birth_date = l.birth_date
                       AND e.department = l.department)
               OR (SELECT count(*) FROM lines x WHERE x.dated AND x.arrival_batch = l.arrival_batch AND x.k = l.k) > 1))
               AS r_unique
    FROM lines l GROUP BY arrival_batch
), cand AS (
    SELECT p.arrival_batch, row_number() OVER (ORDER BY p.arrival_batch) AS r,
           COALESCE((SELECT list(DISTINCT k) FROM lines l WHERE l.arrival_batch = p.arrival_batch AND l.dated), [])
               AS keys
    FROM pre p WHERE NOT r_null AND NOT COALESCE(r_unique, false)
), walk(r, claimed, arrival_batch, ok) AS (
    SELECT 0, []::VARCHAR[], NULL::BIGINT, NULL::BOOLEAN
    UNION ALL
    SELECT c.r, CASE WHEN list_has_any(w.claimed, c.keys) THEN w.claimed ELSE list_concat(w.claimed, c.keys) END,
           c.arrival_batch, NOT list_has_any(w.claimed, c.keys)
    FROM walk w JOIN cand c ON c.r = w.r + 1
), accepted AS (
    SELECT arrival_batch FROM walk WHERE ok
)
SELECT (SELECT COALESCE(max(employee_id), 0) FROM employees_list)
           + row_number() OVER (ORDER BY arrival_batch, line_no) AS employee_id,
       full_name, birth_date, department, arrival_batch, line_no
FROM employee_arrivals WHERE arrival_batch IN (SELECT arrival_batch FROM accepted)
