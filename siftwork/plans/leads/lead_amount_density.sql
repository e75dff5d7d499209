WITH amounts AS (
    SELECT source_category, loan_amount FROM loan_leads WHERE source_category IS NOT NULL AND isfinite(loan_amount)
), spans AS (
    SELECT source_category, stddev_samp(loan_amount) * pow(count(*), -0.2) AS bandwidth,
           min(loan_amount) - 3 * bandwidth AS lo, max(loan_amount) + 3 * bandwidth AS hi
    FROM amounts
    GROUP BY source_category
    HAVING count(DISTINCT loan_amount) > 1
), grid AS (
    SELECT source_category, point::INTEGER AS point, bandwidth, lo + point * (hi - lo) / 99 AS x
    FROM spans, range(100) AS points(point)
)
SELECT source_category, point, bandwidth, x,
       avg(exp(-0.5 * pow((x - loan_amount) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN amounts USING (source_category)
GROUP BY ALL
