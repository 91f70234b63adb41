-- First 512 code points per distinct review.
SELECT review_id, substring(text, 1, 512) AS text_512, length(text) > 512 AS truncated
FROM (SELECT DISTINCT ON (review_id) * FROM reviews)
