WITH points AS (
    SELECT loan_amount - min(loan_amount) OVER () AS x, emi - min(emi) OVER () AS y
    FROM loan_leads
    WHERE isfinite(loan_amount) AND isfinite(emi)
), scaled AS (
    SELECT coalesce(15 * x / nullif(max(x) OVER (), 0), 0) AS u, coalesce(8 * y / nullif(max(y) OVER (), 0), 0) AS v
    FROM points
), placed AS (
    SELECT u, v,
           pow(u - round_even(u, 0), 2) + 3 * pow(v - round_even(v, 0), 2)
               < pow(u - (floor(u) + 0.5), 2) + 3 * pow(v - (floor(v) + 0.5), 2) AS at_corner
    FROM scaled
)
SELECT (2 * CASE WHEN at_corner THEN round_even(u, 0) ELSE floor(u) + 0.5 END)::INTEGER AS cell_u,
       (2 * CASE WHEN at_corner THEN round_even(v, 0) ELSE floor(v) + 0.5 END)::INTEGER AS cell_v,
       count(*) AS n
FROM placed
GROUP BY ALL
