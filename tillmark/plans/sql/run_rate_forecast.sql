SELECT product_id, count(DISTINCT sale_date)::INT AS selling_days,
    sum(quantity * unit_price) / selling_days AS mean_daily_revenue,
    30 * mean_daily_revenue AS forecast_revenue
FROM fact_sales
WHERE sale_date BETWEEN '2024-12-01' AND '2024-12-31' AND quantity * unit_price IS NOT NULL
GROUP BY product_id
