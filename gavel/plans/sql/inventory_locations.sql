SELECT DISTINCT inventory_id, city, street FROM (SELECT unnest(inventory_ids) AS inventory_id, city, street FROM address)
