-- The cheapest way out of the two rules: a smaller loan or a covered account, and a shorter term.
WITH a AS (SELECT application_id, credit_amount::DOUBLE AS x, checking_balance::DOUBLE AS y, duration_months::DOUBLE AS z FROM applications),
fx AS (SELECT x AS v, max(f) AS f FROM (SELECT x, cume_dist() OVER (ORDER BY x) AS f FROM a WHERE x IS NOT NULL) GROUP BY x),
fy AS (SELECT y AS v, max(f) AS f FROM (SELECT y, cume_dist() OVER (ORDER BY y) AS f FROM a WHERE y IS NOT NULL) GROUP BY y),
fz AS (SELECT z AS v, max(f) AS f FROM (SELECT z, cume_dist() OVER (ORDER BY z) AS f FROM a WHERE z IS NOT NULL) GROUP BY z),
nx AS (SELECT max(v) AS v, max(f) AS f FROM fx WHERE v <= 10000), ny AS (SELECT min(v) AS v, min(f) AS f FROM fy WHERE v >= 0),
nz AS (SELECT max(v) AS v, max(f) AS f FROM fz WHERE v < 48),
kinds AS (
  SELECT a.*, coalesce(x > 10000 AND y < 0, false) AS two, coalesce(z >= 48, false) AS long,
         {'feature': 'credit_amount', 'value': x, 'new_value': nx.v, 'cost': fx.f - nx.f} AS mx,
         {'feature': 'checking_balance', 'value': y, 'new_value': ny.v, 'cost': ny.f - fy.f} AS my,
         {'feature': 'duration_months', 'value': z, 'new_value': nz.v, 'cost': fz.f - nz.f} AS mz
  FROM a LEFT JOIN fx ON fx.v = x LEFT JOIN fy ON fy.v = y LEFT JOIN fz ON fz.v = z, nx, ny, nz),
moves AS (
  SELECT application_id, CASE WHEN two THEN 0.875 ELSE 0.75 END::DOUBLE AS p,
         CASE WHEN two THEN [CASE WHEN mx.new_value IS NULL OR round(my.cost, 9) <= round(mx.cost, 9) THEN my ELSE mx END] ELSE [] END
         || CASE WHEN long THEN [mz] ELSE [] END AS m
  FROM kinds WHERE two OR long),
listed AS (SELECT application_id, p, m, unnest(m) AS f FROM moves)
SELECT application_id, f.feature AS feature, p, f.value AS value, f.new_value AS new_value, f.cost AS cost, list_sum(list_transform(m, lambda e: e.cost)) AS total_cost
FROM listed WHERE len(list_filter(m, lambda e: e.new_value IS NULL)) = 0
