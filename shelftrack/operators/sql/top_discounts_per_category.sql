SELECT category_code, CAST(rank AS INTEGER) AS rank, item_id, run_id, idx, price, discount FROM (
  SELECT *, row_number() OVER (PARTITION BY category_code ORDER BY discount DESC, item_id, idx) AS rank
  FROM (SELECT *, (base_price - price) / base_price AS discount FROM catalog_current
        WHERE base_price > 0 AND price IS NOT NULL)
) WHERE rank <= 5
