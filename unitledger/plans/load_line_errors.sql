-- Every line of the load feeds that breaks a declared rule, copies of a line once.
WITH items AS (SELECT DISTINCT ON (arrival_batch, line_no) * FROM item_arrivals),
people AS (SELECT DISTINCT ON (arrival_batch, line_no) * FROM employee_arrivals),
notes AS (SELECT DISTINCT ON (arrival_batch, line_no) *, regexp_replace(receipt_date, '^\s+|\s+$', '', 'g') AS day FROM consignment_arrivals),
units AS (SELECT DISTINCT ON (arrival_batch, line_no) * FROM unit_arrivals),
found AS (
  SELECT 'items_list' AS table_name, arrival_batch, line_no, 'not_null' AS rule, 'title' AS column_name, NULL::BIGINT AS existing_id FROM items WHERE title IS NULL
  UNION ALL SELECT 'employees_list', arrival_batch, line_no, 'not_null', 'full_name', NULL FROM people WHERE full_name IS NULL
  UNION ALL SELECT 'employees_list', arrival_batch, line_no, 'not_null', 'department', NULL FROM people WHERE department IS NULL
  UNION ALL SELECT 'consignment', arrival_batch, line_no, 'not_null', 'number_consignment', NULL FROM notes WHERE number_consignment IS NULL
  UNION ALL SELECT 'consignment', arrival_batch, line_no, 'not_null', 'receipt_date', NULL FROM notes WHERE receipt_date IS NULL
  UNION ALL SELECT 'property_list', arrival_batch, line_no, 'not_null', 'items_id', NULL FROM units WHERE items_id IS NULL
  UNION ALL SELECT 'property_list', arrival_batch, line_no, 'not_null', 'consignment_id', NULL FROM units WHERE consignment_id IS NULL
  UNION ALL SELECT 'consignment', arrival_batch, line_no, 'bad_date', 'receipt_date', NULL FROM notes
    WHERE receipt_date IS NOT NULL AND (NOT regexp_full_match(day, '\d{4}-\d{2}-\d{2}') OR try_cast(day AS DATE) IS NULL)
  UNION ALL SELECT 'property_list', arrival_batch, line_no, 'foreign_key', 'items_id', NULL FROM units
    WHERE items_id IS NOT NULL AND items_id NOT IN (SELECT items_id FROM items_list)
  UNION ALL SELECT 'property_list', arrival_batch, line_no, 'foreign_key', 'consignment_id', NULL FROM units
    WHERE consignment_id IS NOT NULL AND consignment_id NOT IN (SELECT consignment_id FROM consignment)
  UNION ALL SELECT 'property_list', arrival_batch, line_no, 'foreign_key', 'employee_owner', NULL FROM units
    WHERE employee_owner IS NOT NULL AND employee_owner NOT IN (SELECT employee_id FROM employees_list)
  UNION ALL SELECT * FROM (
    SELECT 'items_list', arrival_batch, line_no, 'unique_title', 'title', (SELECT min(items_id) FROM items_list r WHERE r.title = i.title) AS existing
    FROM items i QUALIFY existing IS NOT NULL OR (title IS NOT NULL AND count(*) OVER (PARTITION BY title) > 1))
  UNION ALL SELECT * FROM (
    SELECT 'employees_list', arrival_batch, line_no, 'unique_employee', 'full_name', (SELECT min(employee_id) FROM employees_list r
      WHERE r.full_name = p.full_name AND r.birth_date = p.birth_date AND r.department = p.department) AS existing
    FROM people p QUALIFY existing IS NOT NULL OR (full_name IS NOT NULL AND birth_date IS NOT NULL AND department IS NOT NULL
      AND count(*) OVER (PARTITION BY full_name, birth_date, department) > 1))
)
SELECT * FROM found
