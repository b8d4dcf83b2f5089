WITH months AS (
    SELECT DISTINCT date_trunc('month', cal_date)::DATE AS month_start FROM dim_calendar
),
lines AS (
    SELECT product_id, date_trunc('month', sale_date)::DATE AS month_start,
        quantity * unit_price AS amount
    FROM fact_sales
    WHERE sale_date IN (SELECT cal_date FROM dim_calendar)
),
series AS (
    SELECT product_id, month_start, sum(amount) AS gross
    FROM (
        FROM lines
        UNION ALL
        SELECT product_id, month_start, 0
        FROM (SELECT DISTINCT product_id FROM lines), months
    )
    GROUP BY ALL
)
SELECT product_id, month_start, gross::DOUBLE AS gross_revenue,
    sum(gross) OVER (PARTITION BY product_id ORDER BY month_start)::DOUBLE AS cumulative_revenue
FROM series
QUALIFY year(month_start) = 2024
