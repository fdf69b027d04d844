SELECT DISTINCT * FROM page_captures
