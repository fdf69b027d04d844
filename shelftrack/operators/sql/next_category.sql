SELECT category_idx, category_code, name FROM categories WHERE status = 0 ORDER BY category_idx LIMIT 1
