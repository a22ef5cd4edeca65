WITH days AS (
  SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS d FROM stg_orders)
SELECT d AS date_day, (d - CAST(dayofweek(d) AS INTEGER))::DATE AS date_week,
       date_trunc('month', d)::DATE AS date_month, date_trunc('quarter', d)::DATE AS date_quarter,
       date_trunc('year', d)::DATE AS date_year, CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
       CAST(day(d) AS BIGINT) AS day_of_month, CAST(strftime(d, '%U') AS BIGINT) AS week_of_year,
       CAST(month(d) AS BIGINT) AS month_of_year, CAST(quarter(d) AS BIGINT) AS quarter_of_year,
       CAST(year(d) AS BIGINT) AS year, strftime(d, '%A') AS day_name, strftime(d, '%B') AS month_name,
       CAST(d - (SELECT min(d) FROM days) AS BIGINT) AS days_since_start
FROM days
