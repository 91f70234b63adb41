-- The clean review of smallest keyed hash per (truth, correct) cell.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
clean AS (
  SELECT *, CASE polarity WHEN 1 THEN 'NEGATIVE' WHEN 2 THEN 'POSITIVE' END AS truth
  FROM r WHERE polarity IN (1, 2) AND regexp_matches(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
), scored AS (
  SELECT *, CASE WHEN z > 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS label,
         1.0 / (1.0 + exp(-abs(z) / 2.0)) AS confidence
  FROM (
    SELECT *, (len(list_filter(toks, lambda t: t IN ('good', 'great', 'love', 'best', 'perfect')))
             - len(list_filter(toks, lambda t: t IN ('bad', 'poor', 'hate', 'worst', 'not'))))::INTEGER AS z
    FROM (SELECT *, regexp_extract_all(lower(substring(text, 1, 512)), '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS toks FROM clean)
  )
)
SELECT truth, correct, review_id, label, confidence FROM (
  SELECT *, label = truth AS correct,
         row_number() OVER (PARTITION BY truth, label = truth
                            ORDER BY ('0x' || substr(md5('33|pick|' || review_id), 1, 13))::BIGINT, review_id) AS rn
  FROM scored) WHERE rn = 1
