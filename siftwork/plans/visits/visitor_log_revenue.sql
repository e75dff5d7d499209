WITH amounts AS (
    SELECT *, TRY_CAST(CASE WHEN json_valid(totals) THEN totals END ->> 'transactionRevenue' AS DOUBLE) AS amount
    FROM visits
), paid AS (
    SELECT *, CASE WHEN isfinite(amount) THEN amount END AS revenue FROM amounts
)
SELECT full_visitor_id, count(*) AS n_visits, count(revenue) AS n_paid,
       sum(greatest(revenue, 0)) AS total_revenue,
       CASE WHEN total_revenue > 0 THEN ln(total_revenue) ELSE 0 END AS log_revenue
FROM paid
GROUP BY full_visitor_id
