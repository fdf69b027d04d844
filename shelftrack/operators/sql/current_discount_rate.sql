SELECT run_id, idx, item_id, base_price, price, (base_price - price) / base_price AS discount
FROM catalog_current WHERE base_price > 0 AND price IS NOT NULL
