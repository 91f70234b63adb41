-- Code points per distinct review.
SELECT review_id, length(text)::INTEGER AS chars
FROM (SELECT DISTINCT ON (review_id) * FROM reviews)
