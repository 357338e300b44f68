-- People with no NULL among name, birth date, department registered twice or more.
SELECT full_name, birth_date, department, list_sort(list(employee_id)) AS employee_ids, CAST(count(*) AS BIGINT) AS rows
FROM employees_list
WHERE full_name IS NOT NULL AND birth_date IS NOT NULL AND department IS NOT NULL
GROUP BY full_name, birth_date, department HAVING count(*) >= 2
