-- Flip rate and confidence shift under polarity swaps and negation removal.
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
),
v AS (
  SELECT review_id, label, confidence, 'polarity_swap' AS noise,
         array_to_string(list_transform(regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda x: coalesce(MAP {'good': 'bad', 'bad': 'good', 'great': 'awful', 'awful': 'great',
                                   'love': 'hate', 'hate': 'love'}[lower(x)], x)), ' ') AS vt
  FROM scored
  UNION ALL
  SELECT review_id, label, confidence, 'remove_negations',
         array_to_string(list_filter(regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda x: NOT (lower(x) IN ('not', 'n''t', 'never', 'no', 'none', 'nothing') OR suffix(lower(x), 'n''t'))), ' ')
  FROM scored),
vs AS (
  SELECT *, CASE WHEN z2 > 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS label2,
         1.0 / (1.0 + exp(-abs(z2) / 2.0)) AS confidence2
  FROM (SELECT *, len(list_filter(toks, lambda t: t IN ('good', 'great', 'love', 'best', 'perfect')))
                - len(list_filter(toks, lambda t: t IN ('bad', 'poor', 'hate', 'worst', 'not'))) AS z2
        FROM (SELECT *, regexp_extract_all(lower(substring(vt, 1, 512)), '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS toks FROM v)))
SELECT noise, count(*)::BIGINT AS n, count(*) FILTER (WHERE label <> label2)::BIGINT AS flips,
       (count(*) FILTER (WHERE label <> label2) / count(*))::DOUBLE AS flip_rate,
       avg(abs(confidence - confidence2))::DOUBLE AS mean_shift
FROM vs GROUP BY noise
