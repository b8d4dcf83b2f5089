SELECT region_name, date_trunc('month', sale_date)::DATE AS month_start,
    count(DISTINCT customer_id) FILTER (
        customer_id IN (SELECT customer_id FROM dim_customer WHERE lower(status) = 'ativo')
    ) AS active_customers,
    coalesce(sum(quantity * unit_price), 0)::DOUBLE AS gross_revenue,
    coalesce(gross_revenue / nullif(active_customers, 0), 0) AS revenue_per_customer
FROM fact_sales LEFT JOIN dim_store USING (store_id)
GROUP BY region_name, month_start
