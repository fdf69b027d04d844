-- Each word of an item's newest title with its BM25 weight.
WITH items AS (
SELECT item_id, list_transform(regexp_extract_all(title, '[\p{L}\p{M}\p{N}]+'), lambda w: lower(w)) AS words
FROM catalog_current QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY run_id DESC, idx DESC) = 1
), overall AS (
SELECT count(*) AS items, avg(len(words)) AS avg_len FROM items
), found AS (
SELECT word, item_id, len, count(*) AS n_times
FROM (SELECT item_id, len(words) AS len, unnest(words) AS word FROM items) GROUP BY ALL
), weighed AS (
SELECT *, count(*) OVER (PARTITION BY word) AS n FROM found
)
SELECT word, item_id, n_times,
       ln(1 + (items - n + 0.5) / (n + 0.5)) * n_times * 2.2 / (n_times + 1.2 * (0.25 + 0.75 * len / avg_len)) AS weight
FROM weighed CROSS JOIN overall
