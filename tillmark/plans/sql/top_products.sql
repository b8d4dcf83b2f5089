WITH totals AS (
    SELECT product_id, product_name, category,
        coalesce(sum(net_revenue), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM fact_sales JOIN dim_product USING (product_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INT AS place,
    product_id, product_name, category, revenue::DOUBLE AS net_revenue, quantity
FROM totals
QUALIFY place <= 10
