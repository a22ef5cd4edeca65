WITH days AS (
  SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS d FROM stg_orders)
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id, d AS date_day, date_trunc('week', d)::DATE AS date_week,
       date_trunc('month', d)::DATE AS date_month, date_trunc('quarter', d)::DATE AS date_quarter,
       date_trunc('year', d)::DATE AS date_year, CAST(isodow(d) AS BIGINT) AS day_of_week,
       CAST(day(d) AS BIGINT) AS day_of_month, CAST(weekofyear(d) AS BIGINT) AS week_of_year,
       CAST(month(d) AS BIGINT) AS month_of_year, CAST(quarter(d) AS BIGINT) AS quarter_of_year,
       CAST(year(d) AS BIGINT) AS year, strftime(d, '%A') AS day_name, strftime(d, '%B') AS month_name,
       CAST(isodow(d) >= 6 AS BIGINT) AS is_weekend, CAST(0 AS BIGINT) AS is_holiday
FROM days
