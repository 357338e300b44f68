-- Units per state code with label and holders.
SELECT state,
       CASE state
           WHEN 1 THEN 'Незакреплено за сотрудником(свободно)'
           WHEN 2 THEN 'Закреплено за сотрудником'
           WHEN 3 THEN 'В ремонте'
           WHEN 4 THEN 'Списано'
           ELSE 'n/d state'
       END AS label,
       CAST(count(*) AS BIGINT) AS units,
       CAST(count(employee_owner) AS BIGINT) AS owned
FROM property_list GROUP BY state
