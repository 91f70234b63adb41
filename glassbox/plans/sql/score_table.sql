-- Rule scorer probability and prediction per application.
SELECT application_id, p, CASE WHEN p > 0.5 THEN 1 ELSE 0 END::INTEGER AS prediction, risky
FROM (SELECT *, (CASE WHEN coalesce(credit_amount > 10000 AND checking_balance < 0, false) THEN 0.875 WHEN coalesce(duration_months >= 48, false) THEN 0.75 ELSE 0.125 END)::DOUBLE AS p FROM applications)
