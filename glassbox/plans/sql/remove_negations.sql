-- Negation tokens dropped, tokens rejoined with one space.
WITH t AS (SELECT review_id, regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS toks
           FROM (SELECT DISTINCT ON (review_id) * FROM reviews))
SELECT review_id, array_to_string(kept, ' ') AS cleaned, (len(toks) - len(kept))::INTEGER AS n_removed
FROM (SELECT *, list_filter(toks, lambda x: NOT (lower(x) IN ('not', 'n''t', 'never', 'no', 'none', 'nothing')
                                             OR suffix(lower(x), 'n''t'))) AS kept FROM t)
