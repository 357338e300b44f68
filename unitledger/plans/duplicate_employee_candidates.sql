-- Employees equal after NFC, lower case, trim and collapsed spaces on name and department.
SELECT norm_name, birth_date, norm_department, list_sort(list(employee_id)) AS employee_ids FROM (
    SELECT employee_id,
           trim(regexp_replace(lower(nfc_normalize(full_name)), '\s+', ' ', 'g')) AS norm_name,
           birth_date,
           trim(regexp_replace(lower(nfc_normalize(department)), '\s+', ' ', 'g')) AS norm_department
    FROM employees_list WHERE full_name IS NOT NULL
) GROUP BY norm_name, birth_date, norm_department HAVING count(*) >= 2
