WITH binned AS (
    SELECT lead_id, source_category, name,
           least(coalesce(floor(20 * (x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0)), 0), 19) AS bin
    FROM (
        SELECT * FROM loan_leads WHERE isfinite(existing_emi) AND isfinite(loan_amount) AND isfinite(monthly_income)
    ) UNPIVOT (x FOR name IN (existing_emi, loan_amount, monthly_income))
    WINDOW w AS (PARTITION BY name)
)
SELECT a.name AS column_x, b.name AS column_y, a.source_category,
       a.bin::INTEGER AS bin_x, b.bin::INTEGER AS bin_y, count(*) AS n
FROM binned AS a JOIN binned AS b ON a.lead_id = b.lead_id AND a.name < b.name
GROUP BY ALL
