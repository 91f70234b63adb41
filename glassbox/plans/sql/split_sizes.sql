-- Image counts per split label and overall.
WITH j AS (SELECT CASE WHEN s.split IS NULL THEN 'missing' WHEN s.split = 1 THEN 'train' WHEN s.split = 0 THEN 'test' ELSE 'invalid' END AS split_label
           FROM image_manifest m LEFT JOIN image_splits s USING (img_id))
SELECT split_label, count(*)::BIGINT AS n FROM j GROUP BY split_label
UNION ALL SELECT 'all', count(*)::BIGINT FROM j
