WITH amounts AS (
    SELECT *, TRY_CAST(CASE WHEN json_valid(totals) THEN totals END ->> 'transactionRevenue' AS DOUBLE) AS amount
    FROM visits
), paid AS (
    SELECT *, CASE WHEN isfinite(amount) THEN amount END AS revenue FROM amounts
), marked AS (
    SELECT *, count(DISTINCT dataset) OVER (PARTITION BY full_visitor_id) > 1 AS shared FROM paid
)
SELECT dataset, count(*) AS n_visits,
       count(DISTINCT full_visitor_id) AS n_visitors, count(DISTINCT session_id) AS n_sessions,
       min(visit_date) AS first_date, max(visit_date) AS last_date,
       count(DISTINCT full_visitor_id) FILTER (revenue IS NOT NULL) AS n_buyers,
       count(DISTINCT full_visitor_id) FILTER (shared) AS n_shared_visitors,
       count(DISTINCT full_visitor_id) FILTER (shared AND revenue IS NOT NULL) AS n_shared_buyers
FROM marked
GROUP BY dataset
