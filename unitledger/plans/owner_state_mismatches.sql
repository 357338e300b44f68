-- Assigned units without holder, free units with one.
SELECT property_id, state, employee_owner,
       CASE WHEN state = 2 THEN 'assigned_without_holder' ELSE 'free_with_holder' END AS problem
FROM property_list
WHERE (state = 2 AND employee_owner IS NULL) OR (state = 1 AND employee_owner IS NOT NULL)
