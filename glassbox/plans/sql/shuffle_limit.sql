-- First 200 clean reviews in keyed-hash order, with positions.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
clean AS (
  SELECT *, CASE polarity WHEN 1 THEN 'NEGATIVE' WHEN 2 THEN 'POSITIVE' END AS truth
  FROM r WHERE polarity IN (1, 2) AND regexp_matches(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
)
SELECT (row_number() OVER (ORDER BY h, review_id) - 1)::INTEGER AS pos, review_id
FROM (SELECT review_id, ('0x' || substr(md5('33|order|' || review_id), 1, 13))::BIGINT AS h FROM clean)
ORDER BY h, review_id LIMIT 200
