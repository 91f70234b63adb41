-- Mean and exact median of characters and words.
WITH t AS (
  SELECT length(text) AS c, len(regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS w
  FROM (SELECT DISTINCT ON (review_id) * FROM reviews) WHERE text IS NOT NULL
)
SELECT count(*)::BIGINT AS n, avg(c)::DOUBLE AS mean_chars, median(c)::DOUBLE AS median_chars,
       avg(w)::DOUBLE AS mean_words, median(w)::DOUBLE AS median_words FROM t
