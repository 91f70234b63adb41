-- Keyed adjacent-character swaps in tokens of four or more code points.
WITH t AS (SELECT review_id, regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS toks
           FROM (SELECT DISTINCT ON (review_id) * FROM reviews)),
d AS (
  SELECT review_id, toks,
    list_transform(toks, lambda x, p: {'x': x, 'm': md5('33|typo|' || review_id || '|' || (p - 1))}) AS draws
  FROM t),
s AS (
  SELECT review_id, toks,
    list_transform(draws, lambda r: {'x': r.x,
      'fire': length(r.x) >= 4 AND ('0x' || substr(r.m, 1, 13))::BIGINT / 4503599627370496.0 < 0.1,
      'i': 1 + floor(('0x' || substr(r.m, 14, 13))::BIGINT / 4503599627370496.0 * (length(r.x) - 2))::INTEGER}) AS sw
  FROM d),
e AS (
  SELECT review_id, toks,
    list_transform(sw, lambda r: CASE WHEN r.fire
      THEN substring(r.x, 1, r.i) || substring(r.x, r.i + 2, 1) || substring(r.x, r.i + 1, 1) || substring(r.x, r.i + 3, length(r.x))
      ELSE r.x END) AS noisy
  FROM s)
SELECT review_id, array_to_string(noisy, ' ') AS noisy, len(toks)::INTEGER AS n_tokens,
       CASE WHEN toks IS NOT NULL THEN len(list_filter(list_zip(toks, noisy), lambda z: z[1] <> z[2])) END::INTEGER AS n_changed
FROM e
