WITH sighting AS (
SELECT run_id, idx // 1000000000 AS category_idx, item_id,
       row_number() OVER (PARTITION BY run_id, idx // 1000000000 ORDER BY idx) AS place
FROM (SELECT DISTINCT run_id, idx, item_id FROM staging)
), listed AS (
SELECT run_id, category_idx, item_id, min(place) AS place FROM sighting WHERE item_id IS NOT NULL GROUP BY ALL
), crawl AS (
SELECT a.run_id, a.category_idx, max(b.run_id) AS prev_run_id
FROM (SELECT DISTINCT run_id, category_idx FROM sighting) a
LEFT JOIN (SELECT DISTINCT run_id, category_idx FROM sighting) b ON b.category_idx = a.category_idx AND b.run_id < a.run_id
GROUP BY ALL
)
SELECT l.run_id, l.category_idx, l.item_id, l.place, c.prev_run_id, p.place AS prev_place, p.place - l.place AS climbed
FROM listed l JOIN crawl c ON c.run_id = l.run_id AND c.category_idx = l.category_idx
LEFT JOIN listed p ON p.run_id = c.prev_run_id AND p.category_idx = l.category_idx AND p.item_id = l.item_id
