WITH months AS (
    SELECT DISTINCT date_trunc('month', cal_date)::DATE AS month_start FROM dim_calendar
),
lines AS (
    SELECT region_name, category, date_trunc('month', sale_date)::DATE AS month_start,
        quantity * unit_price AS amount
    FROM fact_sales LEFT JOIN dim_store USING (store_id) LEFT JOIN dim_product USING (product_id)
    WHERE sale_date IN (SELECT cal_date FROM dim_calendar)
),
series AS (
    SELECT region_name, category, month_start, sum(amount) AS gross
    FROM (
        FROM lines
        UNION ALL
        SELECT region_name, category, month_start, 0
        FROM (SELECT DISTINCT region_name, category FROM lines), months
    )
    GROUP BY ALL
)
SELECT this.region_name, this.category, this.month_start, this.gross::DOUBLE AS gross_revenue,
    coalesce(prior_year.gross, 0)::DOUBLE AS previous_year_revenue,
    coalesce((this.gross - prior_year.gross) / nullif(prior_year.gross, 0), 0) AS growth
FROM series this
LEFT JOIN series prior_year
    ON prior_year.region_name IS NOT DISTINCT FROM this.region_name
    AND prior_year.category IS NOT DISTINCT FROM this.category
    AND prior_year.month_start = this.month_start - INTERVAL 1 YEAR
