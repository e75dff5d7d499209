WITH amounts AS (
    SELECT source_category, loan_amount FROM loan_leads WHERE source_category IS NOT NULL AND isfinite(loan_amount)
), quartiles AS (
    SELECT source_category, quantile_cont(loan_amount, 0.25) AS q25,
           quantile_cont(loan_amount, 0.5) AS median, quantile_cont(loan_amount, 0.75) AS q75
    FROM amounts
    GROUP BY source_category
), fenced AS (
    SELECT *, loan_amount BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
    FROM amounts JOIN quartiles USING (source_category)
)
SELECT source_category, count(*) AS n, q25, median, q75,
       min(loan_amount) FILTER (inside) AS whisker_low, max(loan_amount) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY ALL
