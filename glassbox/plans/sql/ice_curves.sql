-- Rule scorer response of every application over four feature grids.
WITH long AS (
  SELECT 'credit_amount' AS feature, credit_amount::DOUBLE AS value FROM applications
  UNION ALL SELECT 'duration_months', duration_months::DOUBLE FROM applications
  UNION ALL SELECT 'checking_balance', checking_balance::DOUBLE FROM applications
  UNION ALL SELECT 'age', age::DOUBLE FROM applications),
st AS (SELECT feature, count(DISTINCT value) AS nd, quantile_cont(value, 0.05) AS lo, quantile_cont(value, 0.95) AS hi
       FROM long WHERE value IS NOT NULL GROUP BY feature),
grid AS (
  SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INTEGER AS grid_index, value
  FROM (SELECT DISTINCT l.feature, l.value FROM long l JOIN st USING (feature) WHERE st.nd < 100 AND l.value IS NOT NULL)
  UNION ALL
  SELECT feature, k::INTEGER, lo + k * ((hi - lo) / 99.0) FROM st, range(100) r(k) WHERE nd >= 100),
ice AS (
  SELECT a.application_id, g.feature, g.grid_index, g.value,
    (CASE WHEN coalesce(CASE WHEN g.feature = 'credit_amount' THEN g.value ELSE a.credit_amount END > 10000
                        AND CASE WHEN g.feature = 'checking_balance' THEN g.value ELSE a.checking_balance END < 0, false) THEN 0.875
          WHEN coalesce(CASE WHEN g.feature = 'duration_months' THEN g.value ELSE a.duration_months END >= 48, false) THEN 0.75
          ELSE 0.125 END)::DOUBLE AS response
  FROM applications a, grid g)
SELECT * FROM ice
