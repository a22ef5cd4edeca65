WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
  FROM stg_orders WHERE is_guest = false AND customer_id IS NOT NULL AND order_date IS NOT NULL),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
grid AS (SELECT s.cohort_month, s.cohort_size,
                unnest(generate_series(s.cohort_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH))::DATE AS month
         FROM sizes s),
counts AS (SELECT c.cohort_month, a.month, count(*) AS active_customers
           FROM active a JOIN cohort c USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS BIGINT) AS months_since, g.cohort_size,
       coalesce(n.active_customers, 0) AS active_customers,
       coalesce(n.active_customers, 0)::DOUBLE / g.cohort_size AS retention
FROM grid g LEFT JOIN counts n ON n.cohort_month = g.cohort_month AND n.month = g.month
