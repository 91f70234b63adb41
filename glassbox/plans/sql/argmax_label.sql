-- Index of the first largest logit.
SELECT input_id, CASE WHEN l1 > -l1 THEN 1 ELSE 0 END::INTEGER AS prediction
FROM (SELECT input_id, list_sum(list_transform(input::DOUBLE[], lambda v, i: ((i - 1) % 5 - 2) / 2.0 * v + v * v * v)) AS l1
      FROM tensor_inputs WHERE len(input) = 192)
