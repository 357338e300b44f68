-- Per (department, title) of held units: units, distinct holders, assigned units.
SELECT e.department, i.title,
       CAST(count(*) AS BIGINT) AS units,
       CAST(count(DISTINCT e.employee_id) AS BIGINT) AS holders,
       CAST(count(*) FILTER (WHERE p.state = 2) AS BIGINT) AS assigned
FROM property_list p
JOIN employees_list e ON e.employee_id = p.employee_owner
JOIN items_list i ON i.items_id = p.items_id
GROUP BY e.department, i.title
