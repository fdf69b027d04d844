SELECT c.run_id, c.idx, c.item_id, c.category_code, k.category_idx,
       regexp_replace(name, '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g') AS name
FROM catalog_current c
LEFT JOIN categories k ON c.category_code = k.category_code
