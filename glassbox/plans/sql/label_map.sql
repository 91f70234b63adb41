-- Polarity code to label name.
SELECT review_id, polarity, CASE polarity WHEN 1 THEN 'NEGATIVE' WHEN 2 THEN 'POSITIVE' END AS truth
FROM (SELECT DISTINCT ON (review_id) * FROM reviews)
