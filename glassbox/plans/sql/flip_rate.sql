-- Label flips per model and variant.
WITH v AS (
  SELECT DISTINCT ON (score_id) score_id, review_id, model_name, variant,
         upper(regexp_replace(label, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS label, score, scored_at
  FROM review_scores),
valid AS (SELECT * FROM v WHERE label IN ('POSITIVE', 'NEGATIVE') AND score IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id, model_name, variant
                                              ORDER BY scored_at DESC, score_id DESC) AS rn FROM valid)
  WHERE rn = 1),
pairs AS (
  SELECT o.review_id, o.model_name, x.variant, o.label, o.score, x.label AS variant_label,
         x.score AS variant_score, o.label <> x.label AS flipped
  FROM latest o JOIN latest x ON o.review_id = x.review_id AND o.model_name = x.model_name
  WHERE o.variant = 'original' AND x.variant <> 'original')
SELECT model_name, variant, count(*)::BIGINT AS n, count(*) FILTER (WHERE flipped)::BIGINT AS flips,
       (count(*) FILTER (WHERE flipped) / count(*))::DOUBLE AS flip_rate
FROM pairs GROUP BY model_name, variant
