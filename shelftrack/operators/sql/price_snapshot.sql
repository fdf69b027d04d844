SELECT item_id, price, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY run_id DESC, idx DESC) AS rn
      FROM catalog_current WHERE item_id IS NOT NULL)
WHERE rn = 1
