WITH ranked AS (
    SELECT product_name, coalesce(sum(quantity * unit_price), 0) AS gross,
        dense_rank() OVER (ORDER BY gross DESC)::INT AS name_rank
    FROM fact_sales LEFT JOIN dim_product USING (product_id)
    GROUP BY product_name
)
SELECT product_name, gross::DOUBLE AS gross_revenue, name_rank AS revenue_rank FROM ranked
