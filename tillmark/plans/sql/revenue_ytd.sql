WITH lines AS (
    SELECT category, sale_date AS cal_date,
        quantity * unit_price AS amount
    FROM fact_sales LEFT JOIN dim_product USING (product_id)
    WHERE sale_date IN (SELECT cal_date FROM dim_calendar)
),
series AS (
    SELECT category, cal_date, sum(amount) AS gross
    FROM (
        FROM lines
        UNION ALL
        SELECT category, cal_date, 0
        FROM (SELECT DISTINCT category FROM lines), dim_calendar
    )
    GROUP BY ALL
)
SELECT category, cal_date, gross::DOUBLE AS gross_revenue,
    sum(gross) OVER (PARTITION BY category, year(cal_date) ORDER BY cal_date)::DOUBLE AS ytd_revenue
FROM series
