-- Lines of accepted catalogue batches, batches judged in order against earlier accepted ones.
WITH RECURSIVE pre AS (
    SELECT arrival_batch,
           bool_or(title IS NULL) AS r_null,
           bool_or(title IN (SELECT title FROM items_list WHERE title IS NOT NULL)
                   OR (SELECT count(*) FROM item_arrivals x WHERE x.arrival_batch = l.arrival_batch AND x.title = l.title) > 1)
               AS r_unique
    FROM item_arrivals l GROUP BY arrival_batch
), cand AS (
    SELECT p.arrival_batch, row_number() OVER (ORDER BY p.arrival_batch) AS r,
           (SELECT list(DISTINCT title) FROM item_arrivals l WHERE l.arrival_batch = p.arrival_batch) AS keys
    FROM pre p WHERE NOT r_null AND NOT COALESCE(r_unique, false)
), walk(r, claimed, arrival_batch, ok) AS (
    SELECT 0, []::VARCHAR[], NULL::BIGINT, NULL::BOOLEAN
    UNION ALL
    SELECT c.r, CASE WHEN list_has_any(w.claimed, c.keys) THEN w.claimed ELSE list_concat(w.claimed, c.keys) END,
           c.arrival_batch, NOT list_has_any(w.claimed, c.keys)
    FROM walk w JOIN cand c ON c.r = w.r + 1
), accepted AS (
    SELECT arrival_batch FROM walk WHERE ok
)
SELECT (SELECT COALESCE(max(items_id), 0) FROM items_list) + row_number() OVER (ORDER BY arrival_batch, line_no) AS items_id,
       title, arrival_batch, line_no
FROM item_arrivals WHERE arrival_batch IN (SELECT arrival_batch FROM accepted)
