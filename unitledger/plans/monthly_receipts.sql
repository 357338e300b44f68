-- Per month of receipt: notes, units brought, distinct models.
WITH n AS (
    SELECT consignment_id, strftime(receipt_date, '%Y-%m') AS month FROM consignment
), notes AS (
    SELECT month, count(*) AS notes FROM n GROUP BY month
), units AS (
    SELECT n.month, count(*) AS units, count(DISTINCT p.items_id) AS items
    FROM property_list p JOIN n ON n.consignment_id = p.consignment_id
    GROUP BY n.month
)
SELECT notes.month, CAST(notes.notes AS BIGINT) AS notes,
       CAST(COALESCE(units.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(units.items, 0) AS BIGINT) AS items
FROM notes LEFT JOIN units ON notes.month IS NOT DISTINCT FROM units.month
