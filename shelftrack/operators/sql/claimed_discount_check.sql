WITH item AS (
SELECT DISTINCT item_id, base_price, price, written_at FROM catalog_current c
WHERE (run_id, idx) = (SELECT max((d.run_id, d.idx)) FROM catalog_current d WHERE d.item_id = c.item_id)
), recorded AS (
SELECT item_id, price, written_at FROM price_history UNION ALL SELECT item_id, price, written_at FROM history_archive
), checked AS (
SELECT item_id, base_price, price,
       (SELECT max(r.price) FROM recorded r WHERE r.item_id = i.item_id AND r.written_at < i.written_at) AS highest_before
FROM item i WHERE base_price > 0 AND price IS NOT NULL
)
SELECT item_id, base_price, price, (base_price - price) / base_price AS claimed_discount, highest_before,
       CASE WHEN highest_before <> 0 THEN (highest_before - price) / highest_before END AS real_discount,
       highest_before >= base_price AS ever_charged
FROM checked
