WITH leads AS (
    SELECT * FROM loan_leads WHERE primary_bank_type IS NOT NULL AND source_category IS NOT NULL
), cells AS (
    SELECT * FROM (SELECT DISTINCT primary_bank_type FROM leads), (SELECT DISTINCT source_category FROM leads)
)
SELECT primary_bank_type, source_category, count(lead_id) AS n,
       avg(loan_amount) FILTER (isfinite(loan_amount)) AS mean_loan_amount,
       avg(existing_emi) FILTER (isfinite(existing_emi)) AS mean_existing_emi,
       avg(emi) FILTER (isfinite(emi)) AS mean_emi
FROM cells LEFT JOIN leads USING (primary_bank_type, source_category)
GROUP BY ALL
