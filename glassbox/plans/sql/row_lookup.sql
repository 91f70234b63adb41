-- All reviews of the most reviewed product.
WITH top AS (SELECT product_id FROM reviews GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)
SELECT DISTINCT ON (review_id) review_id, product_id, polarity, text, lang, created_at, ingested_at
FROM reviews WHERE review_id IN (SELECT review_id FROM reviews WHERE product_id IN (SELECT product_id FROM top))
