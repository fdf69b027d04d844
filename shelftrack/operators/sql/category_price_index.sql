WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, item_id ORDER BY idx DESC) AS rn
                 FROM staging WHERE item_id IS NOT NULL) WHERE rn = 1
)
SELECT run_id, category_code, count(*) AS n_items, CAST(count(price) AS BIGINT) AS n_priced,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       CASE WHEN count(price) > 0 THEN count_if(price IS NOT NULL AND base_price > 0) / count(price) END AS share_discounted
FROM latest GROUP BY run_id, category_code
