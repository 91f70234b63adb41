-- Logits and stable softmax of the cubic scorer.
WITH l AS (
  SELECT input_id, list_sum(list_transform(input::DOUBLE[], lambda v, i: ((i - 1) % 5 - 2) / 2.0 * v + v * v * v)) AS l1
  FROM tensor_inputs WHERE len(input) = 192)
SELECT input_id, [-l1, l1] AS logits,
       [exp(-l1 - greatest(l1, -l1)) / (exp(-l1 - greatest(l1, -l1)) + exp(l1 - greatest(l1, -l1))),
        exp(l1 - greatest(l1, -l1)) / (exp(-l1 - greatest(l1, -l1)) + exp(l1 - greatest(l1, -l1)))] AS probability
FROM l
