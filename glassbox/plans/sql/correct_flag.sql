-- Each distinct call flagged correct when its normalised label equals the truth.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM review_scores),
t AS (SELECT DISTINCT ON (review_id) review_id,
             CASE polarity WHEN 1 THEN 'NEGATIVE' WHEN 2 THEN 'POSITIVE' END AS truth FROM reviews)
SELECT s.score_id, s.review_id, upper(regexp_replace(s.label, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS pred, t.truth,
       coalesce(upper(regexp_replace(s.label, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = t.truth, false) AS correct
FROM s LEFT JOIN t USING (review_id)
