-- One readable row per unit whose model and delivery note exist.
SELECT p.property_id,
       i.title,
       c.number_consignment,
       c.receipt_date,
       'IZp-' || CAST(p.inventory_number AS VARCHAR) AS inventory_number,
       COALESCE(e.full_name, 'n/d') AS full_name,
       CASE p.state
           WHEN 1 THEN 'Незакреплено за сотрудником(свободно)'
           WHEN 2 THEN 'Закреплено за сотрудником'
           WHEN 3 THEN 'В ремонте'
           WHEN 4 THEN 'Списано'
           ELSE 'n/d state'
       END AS state
FROM property_list p
JOIN items_list i ON p.items_id = i.items_id
JOIN consignment c ON c.consignment_id = p.consignment_id
LEFT JOIN employees_list e ON e.employee_id = p.employee_owner
