-- Valid, in-range calls on existing reviews, with the positive-class probability.
WITH s AS (SELECT DISTINCT ON (score_id) score_id, review_id, model_name, variant,
                  upper(regexp_replace(label, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS label, score, scored_at
           FROM review_scores)
SELECT score_id, review_id, model_name, variant, label, score,
       CASE WHEN label = 'POSITIVE' THEN score ELSE 1.0 - score END AS p_positive, scored_at
FROM s WHERE label IN ('POSITIVE', 'NEGATIVE') AND score BETWEEN 0.5 AND 1.0
  AND review_id IN (SELECT review_id FROM reviews)
