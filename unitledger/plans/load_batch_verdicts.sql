-- Verdict of every batch of the four load feeds; item and employee batches judged in order against earlier accepted ones.
WITH RECURSIVE ipre AS (
    SELECT arrival_batch, count(*) AS rows,
           bool_or(title IS NULL) AS r_null,
           COALESCE(bool_or(title IN (SELECT title FROM items_list WHERE title IS NOT NULL)
                   OR (SELECT count(*) FROM item_arrivals x WHERE x.arrival_batch = l.arrival_batch AND x.title = l.title) > 1),
                    false) AS r_rule
    FROM item_arrivals l GROUP BY arrival_batch
), icand AS (
    SELECT p.arrival_batch, row_number() OVER (ORDER BY p.arrival_batch) AS r,
           (SELECT list(DISTINCT title) FROM item_arrivals l WHERE l.arrival_batch = p.arrival_batch) AS keys
    FROM ipre p WHERE NOT r_null AND NOT r_rule
), iwalk(r, claimed, arrival_batch, ok) AS (
    SELECT 0, []::VARCHAR[], NULL::BIGINT, NULL::BOOLEAN
    UNION ALL
    SELECT c.r, CASE WHEN list_has_any(w.claimed, c.keys) THEN w.claimed ELSE list_concat(w.claimed, c.keys) END,
           c.arrival_batch, NOT list_has_any(w.claimed, c.keys)
    FROM iwalk w JOIN icand c ON c.r = w.r + 1
), elines AS (
    SELECT *, full_name IS NOT NULL AND birth_date IS NOT NULL AND department IS NOT NULL AS dated,
           to_json(struct_pack(n := full_name, b := birth_date, d := department)) AS k
    FROM employee_arrivals
), epre AS (
    SELECT arrival_batch, count(*) AS rows,
           bool_or(full_name IS NULL OR department IS NULL) AS r_null,
           COALESCE(bool_or(dated AND (
               EXISTS (SELECT 1 FROM employees_list e WHERE e.full_name = l.full_name AND e.birth_date = l.birth_date
                       AND e.department = l.department)
               OR (SELECT count(*) FROM elines x WHERE x.dated AND x.arrival_batch = l.arrival_batch AND x.k = l.k) > 1)),
                    false) AS r_rule
    FROM elines l GROUP BY arrival_batch
), ecand AS (
    SELECT p.arrival_batch, row_number() OVER (ORDER BY p.arrival_batch) AS r,
           COALESCE((SELECT list(DISTINCT k) FROM elines l WHERE l.arrival_batch = p.arrival_batch AND l.dated), [])
               AS keys
    FROM epre p WHERE NOT r_null AND NOT r_rule
), ewalk(r, claimed, arrival_batch, ok) AS (
    SELECT 0, []::VARCHAR[], NULL::BIGINT, NULL::BOOLEAN
    UNION ALL
    SELECT c.r, CASE WHEN list_has_any(w.claimed, c.keys) THEN w.claimed ELSE list_concat(w.claimed, c.keys) END,
           c.arrival_batch, NOT list_has_any(w.claimed, c.keys)
    FROM ewalk w JOIN ecand c ON c.r = w.r + 1
), clines AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(receipt_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
                   THEN try_strptime(regexp_replace(receipt_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS d
    FROM consignment_arrivals
), cpre AS (
    SELECT arrival_batch, count(*) AS rows,
           bool_or(number_consignment IS NULL OR receipt_date IS NULL) AS r_null,
           bool_or(d IS NULL) AS r_rule
    FROM clines GROUP BY arrival_batch
), upre AS (
    SELECT arrival_batch, count(*) AS rows,
           bool_or(items_id IS NULL OR consignment_id IS NULL) AS r_null,
           bool_or((items_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM items_list i WHERE i.items_id = a.items_id))
               OR (consignment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM consignment c WHERE c.consignment_id = a.consignment_id))
               OR (employee_owner IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees_list e WHERE e.employee_id = a.employee_owner)))
               AS r_rule
    FROM unit_arrivals a GROUP BY arrival_batch
), verdicts AS (
    SELECT 'items_list' AS table_name, p.arrival_batch, p.rows, COALESCE(w.ok, false) AS accepted,
           CASE WHEN p.r_null THEN 'not_null' WHEN COALESCE(w.ok, false) THEN NULL ELSE 'unique_title' END AS first_rule
    FROM ipre p LEFT JOIN iwalk w ON w.arrival_batch = p.arrival_batch
    UNION ALL
    SELECT 'employees_list', p.arrival_batch, p.rows, COALESCE(w.ok, false),
           CASE WHEN p.r_null THEN 'not_null' WHEN COALESCE(w.ok, false) THEN NULL ELSE 'unique_employee' END
    FROM epre p LEFT JOIN ewalk w ON w.arrival_batch = p.arrival_batch
    UNION ALL
    SELECT 'consignment', arrival_batch, rows, NOT (r_null OR r_rule),
           CASE WHEN r_null THEN 'not_null' WHEN r_rule THEN 'bad_date' END
    FROM cpre
    UNION ALL
    SELECT 'property_list', arrival_batch, rows, NOT (r_null OR r_rule),
           CASE WHEN r_null THEN 'not_null' WHEN r_rule THEN 'foreign_key' END
    FROM upre
)
SELECT table_name, arrival_batch, CAST(rows AS BIGINT) AS rows, accepted, first_rule FROM verdicts
