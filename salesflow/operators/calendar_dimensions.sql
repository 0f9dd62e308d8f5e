-- Calendar columns of every distinct non-NULL week start date.
SELECT week_start_date,
       CAST(year(week_start_date) AS INTEGER) AS sale_year,
       CAST(quarter(week_start_date) AS INTEGER) AS sale_quarter,
       CAST(month(week_start_date) AS INTEGER) AS sale_month,
       strftime(week_start_date, '%B') AS month_name,
       strftime(week_start_date, '%Y-%m') AS year_month,
       CAST(weekofyear(week_start_date) AS INTEGER) AS week_num
FROM (SELECT DISTINCT week_start_date FROM weekly_segments WHERE week_start_date IS NOT NULL) AS w
