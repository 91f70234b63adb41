-- White-space separated tokens per distinct review.
SELECT review_id, len(regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::INTEGER AS words
FROM (SELECT DISTINCT ON (review_id) * FROM reviews)
