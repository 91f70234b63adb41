-- Confidence per word-count bin, all bins present.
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
bins(bin, lo, hi) AS (VALUES (0, 0, 50), (1, 50, 100), (2, 100, 200), (3, 200, 500), (4, 500, 10000)),
w AS (SELECT confidence, len(regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS words FROM scored)
SELECT b.bin::INTEGER AS bin, b.lo::INTEGER AS lo, b.hi::INTEGER AS hi, count(w.words)::BIGINT AS n,
       avg(w.confidence)::DOUBLE AS mean_confidence, stddev_samp(w.confidence)::DOUBLE AS std_confidence
FROM bins b LEFT JOIN w ON w.words > b.lo AND w.words <= b.hi
GROUP BY b.bin, b.lo, b.hi
