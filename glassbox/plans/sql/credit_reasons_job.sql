-- Shapley values over the three features that the scorer reads, from mean scores of mixed rows.
WITH rows_ AS (
  SELECT *, coalesce(credit_amount > 10000, false) AS a, coalesce(checking_balance < 0, false) AS b, coalesce(duration_months >= 48, false) AS c FROM applications),
kinds AS (SELECT a, b, c, count(*) AS n FROM rows_ GROUP BY ALL),
mixed AS (
  SELECT o.a, o.b, o.c, s.s, sum(k.n * CASE WHEN CASE WHEN s.s & 1 > 0 THEN o.a ELSE k.a END AND CASE WHEN s.s & 2 > 0 THEN o.b ELSE k.b END THEN 0.875
                                            WHEN CASE WHEN s.s & 4 > 0 THEN o.c ELSE k.c END THEN 0.75 ELSE 0.125 END)::DOUBLE / sum(k.n) AS v
  FROM kinds o, kinds k, range(8) s(s) GROUP BY ALL),
v AS (SELECT a, b, c, list(v ORDER BY s) AS v FROM mixed GROUP BY ALL),
gains AS (
  SELECT r.*, CASE WHEN r.a AND r.b THEN 0.875 WHEN r.c THEN 0.75 ELSE 0.125 END::DOUBLE AS p,
         (v[2] - v[1]) / 3 + (v[4] - v[3]) / 6 + (v[6] - v[5]) / 6 + (v[8] - v[7]) / 3 AS ga,
         (v[3] - v[1]) / 3 + (v[4] - v[2]) / 6 + (v[7] - v[5]) / 6 + (v[8] - v[6]) / 3 AS gb,
         (v[5] - v[1]) / 3 + (v[6] - v[2]) / 6 + (v[7] - v[3]) / 6 + (v[8] - v[4]) / 3 AS gc
  FROM rows_ r JOIN v USING (a, b, c)),
long AS (
  SELECT application_id, p, unnest([
    {'feature': 'age', 'value': age, 'g': 0.0}, {'feature': 'credit_amount', 'value': credit_amount, 'g': ga},
    {'feature': 'duration_months', 'value': duration_months, 'g': gc}, {'feature': 'installment_rate', 'value': installment_rate, 'g': 0.0},
    {'feature': 'residence_years', 'value': residence_years, 'g': 0.0}, {'feature': 'existing_credits', 'value': existing_credits, 'g': 0.0},
    {'feature': 'dependents', 'value': dependents, 'g': 0.0}, {'feature': 'checking_balance', 'value': checking_balance, 'g': gb},
    {'feature': 'savings_balance', 'value': savings_balance, 'g': 0.0}]) AS f FROM gains)
SELECT application_id, p, f.feature AS feature, f.value::DOUBLE AS value, round(f.g, 9) AS contribution,
       row_number() OVER (PARTITION BY application_id ORDER BY round(f.g, 9) DESC, f.feature)::INT AS rank FROM long
