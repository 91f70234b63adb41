-- Signed per-pixel sum of attributions over channels.
WITH t AS (
  SELECT input_id, input::DOUBLE[] AS x,
         coalesce(baseline::DOUBLE[], list_transform(input, lambda v: 0.0)) AS b, target
  FROM tensor_inputs
  WHERE len(input) = 192 AND (baseline IS NULL OR len(baseline) = len(input))),
c AS (
  SELECT *, coalesce(target, CASE WHEN list_sum(list_transform(x, lambda v, i: ((i - 1) % 5 - 2) / 2.0 * v + v * v * v)) > 0
                             THEN 1 ELSE 0 END) AS class
  FROM t),
e AS (SELECT input_id, class, j - 1 AS pos, x[j] AS xj, b[j] AS bj FROM c, range(1, 193) r(j)),
ig AS (
  SELECT input_id, class::INTEGER AS class, pos::INTEGER AS pos,
         ((xj - bj) * avg(CASE WHEN class = 1 THEN 1.0 ELSE -1.0 END
                          * ((pos % 5 - 2) / 2.0 + 3.0 * (bj + (i / 50.0) * (xj - bj)) * (bj + (i / 50.0) * (xj - bj)))))::DOUBLE AS attribution
  FROM e, range(0, 51) s(i) GROUP BY input_id, class, pos, xj, bj),
map AS (SELECT input_id, (pos // 3 // 8)::INTEGER AS y, (pos // 3 % 8)::INTEGER AS x, sum(attribution) AS value
        FROM ig GROUP BY input_id, pos // 3)
SELECT input_id, y, x, value FROM map
