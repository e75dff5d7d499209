WITH rates AS (
    SELECT interest_rate AS x FROM loan_leads WHERE isfinite(interest_rate)
), bounds AS (
    SELECT CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM rates
    HAVING count(*) > 0
)
SELECT bin::INTEGER AS bin, lo + bin * (hi - lo) / 10 AS bin_low, lo + (bin + 1) * (hi - lo) / 10 AS bin_high,
       (SELECT count(*) FROM rates WHERE least(floor(10 * (x - lo) / (hi - lo)), 9) = bins.bin) AS n
FROM bounds, range(10) AS bins(bin)
