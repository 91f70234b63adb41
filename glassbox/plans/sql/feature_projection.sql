-- Key, features in model order, label.
SELECT application_id, age, credit_amount, duration_months, installment_rate, residence_years,
       existing_credits, dependents, checking_balance, savings_balance, risky
FROM applications
