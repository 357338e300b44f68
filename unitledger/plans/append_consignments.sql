-- Lines of accepted delivery-note batches with new keys after the largest one.
WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(receipt_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
                   THEN try_strptime(regexp_replace(receipt_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS d
    FROM consignment_arrivals
), bad AS (
    SELECT DISTINCT arrival_batch FROM lines WHERE number_consignment IS NULL OR receipt_date IS NULL OR d IS NULL
), ok AS (
    SELECT * FROM lines WHERE arrival_batch NOT IN (SELECT arrival_batch FROM bad)
)
SELECT (SELECT COALESCE(max(consignment_id), 0) FROM consignment) + row_number() OVER (ORDER BY arrival_batch, line_no)
           AS consignment_id,
       number_consignment, d AS receipt_date, arrival_batch, line_no
FROM ok
