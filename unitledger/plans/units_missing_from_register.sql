-- Units the register view drops, with which match failed.
SELECT p.property_id, p.items_id, p.consignment_id,
       NOT EXISTS (SELECT 1 FROM items_list i WHERE i.items_id = p.items_id) AS missing_item,
       NOT EXISTS (SELECT 1 FROM consignment c WHERE c.consignment_id = p.consignment_id) AS missing_consignment
FROM property_list p
WHERE NOT EXISTS (SELECT 1 FROM items_list i WHERE i.items_id = p.items_id)
   OR NOT EXISTS (SELECT 1 FROM consignment c WHERE c.consignment_id = p.consignment_id)
