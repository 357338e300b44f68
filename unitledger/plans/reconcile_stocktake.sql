-- Scanned tags against the register.
WITH tags AS (
    SELECT items_id, TRY_CAST(nullif(regexp_extract(tag, '^\s*izp-([0-9]+)\s*$', 1, 'i'), '') AS BIGINT) AS inventory_number
    FROM stocktake_scans
), pairs AS (
    SELECT items_id, inventory_number FROM tags WHERE inventory_number IS NOT NULL
    UNION SELECT items_id, inventory_number FROM property_list
    WHERE inventory_number IS NOT NULL AND items_id IN (SELECT items_id FROM stocktake_scans)
), seen AS (
    SELECT items_id, inventory_number, count(*) AS scans FROM tags WHERE inventory_number IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT items_id, inventory_number, count(DISTINCT property_id) AS units, bool_or(state IS DISTINCT FROM 4) AS in_use
    FROM property_list GROUP BY ALL
), judged AS (
    SELECT p.items_id, p.inventory_number, CASE
        WHEN scans IS NULL AND in_use THEN 'missing'
        WHEN scans IS NULL THEN NULL
        WHEN in_use THEN 'found'
        WHEN units > 0 THEN 'written_off'
        WHEN p.inventory_number IN (SELECT inventory_number FROM property_list WHERE inventory_number IS NOT NULL) THEN 'other_model'
        ELSE 'unknown' END AS finding,
        coalesce(scans, 0) AS scans, coalesce(units, 0) AS units
    FROM pairs p LEFT JOIN seen USING (items_id, inventory_number) LEFT JOIN listed USING (items_id, inventory_number)
)
SELECT * FROM judged WHERE finding IS NOT NULL
