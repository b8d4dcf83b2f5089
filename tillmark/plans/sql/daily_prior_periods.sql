WITH lines AS (
    SELECT store_id, sale_date AS cal_date,
        quantity * unit_price AS amount
    FROM fact_sales
    WHERE sale_date IN (SELECT cal_date FROM dim_calendar)
),
series AS (
    SELECT store_id, cal_date, coalesce(sum(amount), 0)::DOUBLE AS gross
    FROM (FROM dim_store, dim_calendar) LEFT JOIN lines USING (store_id, cal_date)
    GROUP BY ALL
)
SELECT this.store_id, this.cal_date, this.gross AS gross_revenue,
    coalesce(prior_month.gross, 0) AS previous_month_revenue,
    coalesce(prior_year.gross, 0) AS previous_year_revenue
FROM series this
LEFT JOIN series prior_month
    ON prior_month.store_id = this.store_id
    AND prior_month.cal_date = this.cal_date - INTERVAL 1 MONTH
LEFT JOIN series prior_year
    ON prior_year.store_id = this.store_id
    AND prior_year.cal_date = this.cal_date - INTERVAL 1 YEAR
WHERE year(this.cal_date) = 2024
