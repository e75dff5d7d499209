SELECT column_name, level,
       count(*) FILTER (approved = '0') AS n_declined, count(*) FILTER (approved = '1') AS n_approved,
       n_approved / count(*) AS approval_rate
FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_leads WHERE approved IN (0, 1))
UNPIVOT (
    level FOR column_name IN (
        gender, city_code, city_category, employer_code, employer_category1, employer_category2,
        primary_bank_code, primary_bank_type, contacted, lead_source, source_category, var1
    )
)
GROUP BY column_name, level
