SELECT category_code, review_star, count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
       CAST(coalesce(sum(review_count), 0) AS BIGINT) AS total_reviews
FROM catalog_current GROUP BY category_code, review_star
