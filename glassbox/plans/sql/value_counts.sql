-- Language frequencies over distinct reviews, ranked.
SELECT lang, n, row_number() OVER (ORDER BY n DESC, lang)::INTEGER AS rank
FROM (SELECT lang, count(*)::BIGINT AS n FROM (SELECT DISTINCT ON (review_id) * FROM reviews)
      WHERE lang IS NOT NULL GROUP BY lang)
