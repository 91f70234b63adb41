-- Whole-token swaps from the exact polarity_swap rule set, first rule per key.
WITH rules AS (
  SELECT lower(find_text) AS k, lower(coalesce(replace_text, '')) AS v,
         row_number() OVER (PARTITION BY lower(find_text) ORDER BY ordinal, rule_id) AS rn
  FROM rewrite_rules WHERE rule_set = 'polarity_swap'),
m AS (SELECT map_from_entries(list((k, v))) AS m FROM rules WHERE rn = 1),
t AS (SELECT review_id, regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS toks
      FROM (SELECT DISTINCT ON (review_id) * FROM reviews))
SELECT review_id,
       array_to_string(list_transform(toks, lambda x: coalesce(m.m[lower(x)], x)), ' ') AS swapped,
       CASE WHEN toks IS NOT NULL THEN len(list_filter(toks, lambda x: m.m[lower(x)] IS NOT NULL)) END::INTEGER AS n_swapped
FROM t, m
