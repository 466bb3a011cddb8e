-- uses: reporting_period
SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       monthname(date) AS month_name, quarter(date)::INT AS quarter, dayname(date) AS day_of_week
FROM (SELECT unnest(generate_series(first_day, as_of, INTERVAL 1 DAY))::DATE AS date FROM reporting_period)
