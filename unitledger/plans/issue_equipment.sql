-- Every clean issue request judged alone against the register as given.
WITH clean AS ({clean_requests}),
req AS (SELECT * FROM clean WHERE op = 'issue'),
named AS (
    SELECT r.request_id, e.full_name AS employee_name, e.employee_id IS NOT NULL AS found
    FROM req r LEFT JOIN employees_list e ON e.employee_id = r.employee_id
), el AS (
    SELECT request_id, employee_id, unnest(property_ids) AS pid, unnest(range(1, len(property_ids) + 1)) AS pos FROM req
), missing AS (
    SELECT request_id, list(pid ORDER BY pos) AS missing_ids FROM el
    WHERE pid IS NULL OR NOT EXISTS (SELECT 1 FROM property_list p WHERE p.property_id = el.pid)
    GROUP BY request_id
), ids AS (
    SELECT DISTINCT request_id, employee_id, pid FROM el WHERE pid IS NOT NULL
), reg AS (
    SELECT p.property_id, i.title FROM property_list p
    JOIN items_list i ON p.items_id = i.items_id
    JOIN consignment c ON c.consignment_id = p.consignment_id
), blocked AS (
    SELECT DISTINCT ids.request_id FROM ids JOIN property_list p ON p.property_id = ids.pid WHERE p.state IN (2, 3, 4)
), titles AS (
    SELECT ids.request_id, list(reg.title ORDER BY reg.property_id, reg.title NULLS LAST) AS titles
    FROM ids JOIN reg ON reg.property_id = ids.pid GROUP BY ids.request_id
),
judged AS (
    SELECT r.request_id, r.op, CASE WHEN NOT n.found THEN 'E1' WHEN m.missing_ids IS NOT NULL THEN 'E2' WHEN b.request_id IS NOT NULL THEN 'E3' ELSE 'OK' END AS status, m.missing_ids, n.employee_name, t.titles
    FROM req r JOIN named n USING (request_id)
    LEFT JOIN missing m USING (request_id)
    LEFT JOIN titles t USING (request_id)
    LEFT JOIN blocked b USING (request_id)
)
SELECT request_id, op, status,
       CASE status
           WHEN 'E1' THEN 'Некорректный ID сотрудника'
           WHEN 'E2' THEN 'Несуществующий ID ->> [' || array_to_string(list_transform(missing_ids, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ', ') || ']'
           WHEN 'E3' THEN 'Попытка закрепить недоступное оборудование'
           WHEN 'E4' THEN 'Попытка открепить от сотрудника оборудование, которое за ним не было закреплено'
       END AS message,
       CASE status
           WHEN 'E2' THEN 'Проверьте введенный массив _property_id'
           WHEN 'E3' THEN 'Убедитесь, что оборудование не занято, не списано и не находится в ремонте (state)'
       END AS hint,
       CASE WHEN status = 'OK' THEN employee_name END AS employee_name,
       CASE WHEN status = 'OK' THEN titles END AS titles,
       CASE WHEN status = 'OK' THEN CAST(json_object('Закреплено за сотрудником', employee_name, 'Оборудование', titles) AS VARCHAR) END AS receipt
FROM judged
