-- Per holding employee: units by state and sorted distinct titles.
SELECT e.employee_id, any_value(e.full_name) AS full_name, any_value(e.department) AS department,
       CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE p.state = 1) AS BIGINT) AS free_state,
       CAST(count(*) FILTER (WHERE p.state = 2) AS BIGINT) AS assigned,
       CAST(count(*) FILTER (WHERE p.state = 3) AS BIGINT) AS in_repair,
       CAST(count(*) FILTER (WHERE p.state = 4) AS BIGINT) AS written_off,
       CAST(count(*) FILTER (WHERE p.state IS NULL OR p.state NOT IN (1, 2, 3, 4)) AS BIGINT) AS other_state,
       COALESCE(list_sort(list_distinct(list(i.title) FILTER (WHERE i.title IS NOT NULL))), []) AS titles
FROM property_list p
JOIN employees_list e ON e.employee_id = p.employee_owner
LEFT JOIN items_list i ON i.items_id = p.items_id
GROUP BY e.employee_id
