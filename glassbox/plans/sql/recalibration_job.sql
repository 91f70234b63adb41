-- The isotonic fit at a score: the largest, over lower starts, of the smallest mean over higher ends.
WITH v AS (
  SELECT DISTINCT ON (score_id) score_id, review_id, model_name, variant,
         upper(regexp_replace(label, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS label, score, scored_at
  FROM review_scores),
valid AS (SELECT * FROM v WHERE label IN ('POSITIVE', 'NEGATIVE') AND score IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id, model_name, variant
                                              ORDER BY scored_at DESC, score_id DESC) AS rn FROM valid)
  WHERE rn = 1),
r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
clean AS (
  SELECT *, CASE polarity WHEN 1 THEN 'NEGATIVE' WHEN 2 THEN 'POSITIVE' END AS truth
  FROM r WHERE polarity IN (1, 2) AND regexp_matches(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')),
counts AS (
  SELECT model_name, score AS x, count(*) AS n, count(*) FILTER (WHERE label = truth) AS hits
  FROM latest l JOIN clean c USING (review_id) WHERE l.variant = 'original' GROUP BY ALL),
sums AS (SELECT *, sum(n) OVER w AS cn, sum(hits) OVER w AS ch FROM counts WINDOW w AS (PARTITION BY model_name ORDER BY x)),
spans AS (
  SELECT a.model_name, a.x AS start, b.x AS x,
         min((b.ch - a.ch + a.hits)::DOUBLE / (b.cn - a.cn + a.n)::DOUBLE) OVER (PARTITION BY a.model_name, a.x ORDER BY b.x DESC) AS least
  FROM sums a JOIN sums b ON a.model_name = b.model_name AND a.x <= b.x),
fit AS (SELECT model_name, x, max(least) AS f FROM spans GROUP BY ALL)
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY f) - 1)::INT AS step, min(x) AS lo, max(x) AS hi, sum(n)::BIGINT AS n,
       sum(x * n) / sum(n) AS mean_confidence, f AS accuracy
FROM fit JOIN counts USING (model_name, x) GROUP BY model_name, f
