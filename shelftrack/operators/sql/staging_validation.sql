WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, idx, item_id, category_code, category, title, main_content,
                                            sub_content, base_price, price, review_star, review_count, image_url,
                                            reward_url) AS copy
  FROM staging
), flags AS (
  SELECT run_id, idx, item_id, 'no_item_id' AS flag FROM numbered WHERE item_id IS NULL
  UNION ALL SELECT run_id, idx, item_id, 'no_price' FROM numbered WHERE price IS NULL
  UNION ALL SELECT run_id, idx, item_id, 'no_image' FROM numbered WHERE image_url IS NULL
  UNION ALL SELECT run_id, idx, item_id, 'empty_title' FROM numbered WHERE title = ''
  UNION ALL SELECT run_id, idx, item_id, 'duplicate_row' FROM numbered WHERE copy > 1
  UNION ALL SELECT run_id, idx, item_id, 'code_mismatch' FROM numbered WHERE category IS DISTINCT FROM category_code
)
SELECT * FROM flags
