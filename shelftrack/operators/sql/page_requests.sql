SELECT category_idx, category_code, CAST(p AS INTEGER) AS page,
       'https://www.shop.example/np/categories/' || CAST(category_code AS VARCHAR) || '?listSize=60&page=' ||
       CAST(p AS VARCHAR) || '&filterType=rocket%2C' AS url
FROM categories, range(1, 11) t(p)
WHERE status = 0 AND category_code IS NOT NULL
