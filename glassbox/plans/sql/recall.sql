-- Recall of the risky class for the rule scorer.
SELECT count(*) FILTER (WHERE risky = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE risky = 1 AND pred = 1)::BIGINT AS true_positives,
       coalesce(count(*) FILTER (WHERE risky = 1 AND pred = 1) / nullif(count(*) FILTER (WHERE risky = 1), 0), 0.0)::DOUBLE AS recall
FROM (SELECT risky, CASE WHEN (CASE WHEN coalesce(credit_amount > 10000 AND checking_balance < 0, false) THEN 0.875 WHEN coalesce(duration_months >= 48, false) THEN 0.75 ELSE 0.125 END) > 0.5 THEN 1 ELSE 0 END AS pred FROM applications WHERE risky IS NOT NULL)
