-- Non-empty note numbers used by two or more notes.
SELECT number_consignment, list_sort(list(consignment_id)) AS consignment_ids,
       min(receipt_date) AS first_date, max(receipt_date) AS last_date
FROM consignment
WHERE number_consignment IS NOT NULL AND number_consignment <> ''
GROUP BY number_consignment
HAVING count(*) >= 2
