-- Requester name and existence per clean request.
WITH clean AS ({clean_requests})
SELECT c.request_id, c.employee_id, e.full_name, e.employee_id IS NOT NULL AS found
FROM clean c LEFT JOIN employees_list e ON e.employee_id = c.employee_id
