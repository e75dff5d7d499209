SELECT monthly_income AS threshold,
       (sum(sum(approved)) OVER higher)::BIGINT AS tp,
       (sum(sum(1 - approved)) OVER higher)::BIGINT AS fp,
       tp / nullif(sum(sum(approved)) OVER (), 0) AS tpr,
       fp / nullif(sum(sum(1 - approved)) OVER (), 0) AS fpr
FROM loan_leads
WHERE approved IN (0, 1) AND isfinite(monthly_income)
GROUP BY monthly_income
WINDOW higher AS (ORDER BY monthly_income DESC)
