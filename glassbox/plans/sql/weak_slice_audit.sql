-- Accuracy and confidence of latest original calls for every subset of language, length and quarter.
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
judged AS (
  SELECT l.model_name, l.score, (l.label = c.truth)::INT AS hit,
         coalesce(nullif(lower(regexp_replace(c.lang, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), 'unknown') AS lang,
         len(regexp_extract_all(c.text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS words,
         year(c.created_at) || 'Q' || quarter(c.created_at) AS quarter
  FROM latest l JOIN clean c USING (review_id) WHERE l.variant = 'original'),
binned AS (
  SELECT *, CASE WHEN words <= 0 OR words > 10000 THEN 'none' WHEN words <= 50 THEN '0' WHEN words <= 100 THEN '1'
                 WHEN words <= 200 THEN '2' WHEN words <= 500 THEN '3' ELSE '4' END AS length_bin FROM judged),
cubed AS (
  SELECT model_name, lang, length_bin, quarter, grouping(lang) AS gl, grouping(length_bin) AS gb, grouping(quarter) AS gq,
         count(*) AS n, avg(hit) AS accuracy, avg(score) AS confidence
  FROM binned GROUP BY GROUPING SETS ((model_name), (model_name, lang), (model_name, length_bin), (model_name, quarter), (model_name, lang, length_bin),
                                      (model_name, lang, quarter), (model_name, length_bin, quarter), (model_name, lang, length_bin, quarter)))
SELECT c.model_name, concat_ws(',', CASE WHEN c.gl = 0 THEN 'lang' END, CASE WHEN c.gb = 0 THEN 'length_bin' END, CASE WHEN c.gq = 0 THEN 'quarter' END) AS attributes,
       CASE WHEN c.gl = 0 THEN c.lang ELSE 'all' END AS lang, CASE WHEN c.gb = 0 THEN c.length_bin ELSE 'all' END AS length_bin,
       CASE WHEN c.gq = 0 THEN c.quarter ELSE 'all' END AS quarter,
       c.n::BIGINT AS n, c.accuracy, c.confidence AS mean_confidence, c.confidence - c.accuracy AS overconfidence, a.accuracy - c.accuracy AS deficit
FROM cubed c JOIN cubed a ON a.model_name = c.model_name AND a.gl = 1 AND a.gb = 1 AND a.gq = 1
