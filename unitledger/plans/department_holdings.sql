-- Per department of holders: holders, units and assigned units.
SELECT e.department,
       CAST(count(DISTINCT e.employee_id) AS BIGINT) AS holders,
       CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE p.state = 2) AS BIGINT) AS assigned_units
FROM property_list p
JOIN employees_list e ON e.employee_id = p.employee_owner
GROUP BY e.department
