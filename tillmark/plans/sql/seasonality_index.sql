WITH totals AS (
    SELECT category, month(sale_date)::INT AS month_of_year, sum(quantity * unit_price) AS gross
    FROM fact_sales LEFT JOIN dim_product USING (product_id)
    WHERE sale_date IS NOT NULL AND quantity * unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT category, month_of_year, gross::DOUBLE AS gross_revenue,
    coalesce(gross / nullif(avg(gross) OVER (PARTITION BY category), 0), 0) AS seasonality_index
FROM totals
