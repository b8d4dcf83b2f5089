WITH ranked AS (
    SELECT product_name, coalesce(sum(quantity * unit_price), 0) AS gross,
        dense_rank() OVER (ORDER BY gross DESC)::INT AS name_rank
    FROM fact_sales LEFT JOIN dim_product USING (product_id)
    GROUP BY product_name
)
SELECT if(name_rank <= 10, product_name, 'Outros') AS label,
    if(name_rank <= 10, name_rank, NULL) AS revenue_rank,
    sum(gross)::DOUBLE AS gross_revenue, count(*) AS name_count
FROM ranked
GROUP BY ALL
