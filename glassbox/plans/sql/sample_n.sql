-- 2,000 clean reviews with the smallest keyed hash of (33, sample, id).
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
clean AS (
  SELECT *, CASE polarity WHEN 1 THEN 'NEGATIVE' WHEN 2 THEN 'POSITIVE' END AS truth
  FROM r WHERE polarity IN (1, 2) AND regexp_matches(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
)
SELECT review_id, product_id, polarity, text FROM clean
ORDER BY ('0x' || substr(md5('33|sample|' || review_id), 1, 13))::BIGINT, review_id LIMIT 2000
