WITH days AS (
    SELECT DISTINCT date_key, make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) AS d
    FROM dated_rows WHERE is_valid
)
SELECT date_key, d AS full_date, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
       'Q' || quarter(d) AS quarter_name, month(d)::INTEGER AS month, monthname(d) AS month_name,
       strftime(d, '%Y-%m') AS year_month, strftime(d, '%W')::INTEGER AS week_number, day(d)::INTEGER AS day,
       dayname(d) AS day_of_week, dayofweek(d)::INTEGER AS day_of_week_number, if(isodow(d) > 5, 1, 0) AS is_weekend,
       date_trunc('month', d)::DATE AS month_start_date, last_day(d) AS month_end_date,
       year(d + INTERVAL 6 MONTH)::INTEGER AS fiscal_year,
       ((quarter(d) + 1) % 4 + 1 + if(date_key % 10000 IN (1231, 331), 1, 0))::INTEGER AS fiscal_quarter
FROM days
UNION ALL SELECT 0, DATE '1900-01-01', 1900, 1, 'Q1', 1, 'Unknown', '1900-01', 0, 1, 'Unknown', 0, 0,
    DATE '1900-01-01', DATE '1900-01-31', 1900, 1
