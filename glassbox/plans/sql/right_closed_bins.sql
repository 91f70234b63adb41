-- Word counts in right-closed bins on edges 0, 50, 100, 200, 500, 10000.
SELECT review_id, words,
  CASE WHEN words > 0 AND words <= 50 THEN 0 WHEN words > 50 AND words <= 100 THEN 1
       WHEN words > 100 AND words <= 200 THEN 2 WHEN words > 200 AND words <= 500 THEN 3
       WHEN words > 500 AND words <= 10000 THEN 4 END AS bin
FROM (SELECT review_id, len(regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::INTEGER AS words
      FROM (SELECT DISTINCT ON (review_id) * FROM reviews))
