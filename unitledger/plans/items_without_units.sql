-- Catalogue models that no unit refers to.
SELECT i.items_id, i.title FROM items_list i
WHERE NOT EXISTS (SELECT 1 FROM property_list p WHERE p.items_id = i.items_id)
