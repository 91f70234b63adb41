-- What each model gets right or wrong where another one doesn't, on reviews that both have judged.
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
  SELECT l.review_id, l.model_name, l.label, c.truth FROM latest l JOIN clean c USING (review_id) WHERE l.variant = 'original')
SELECT o.model_name AS old_model, n.model_name AS new_model, coalesce(o.truth, 'all') AS truth, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE o.label = n.label)::BIGINT AS agreed,
       count(*) FILTER (WHERE o.label <> o.truth AND n.label = o.truth)::BIGINT AS fixed,
       count(*) FILTER (WHERE o.label = o.truth AND n.label <> o.truth)::BIGINT AS broken,
       avg((o.label = o.truth)::INT)::DOUBLE AS old_accuracy, avg((n.label = o.truth)::INT)::DOUBLE AS new_accuracy
FROM judged o JOIN judged n ON o.review_id = n.review_id AND o.model_name <> n.model_name
GROUP BY GROUPING SETS ((o.model_name, n.model_name, o.truth), (o.model_name, n.model_name))
