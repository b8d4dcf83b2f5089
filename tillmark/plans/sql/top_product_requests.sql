WITH totals AS (
    SELECT product_id, product_name, category,
        coalesce(sum(net_revenue), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM fact_sales JOIN dim_product USING (product_id)
    GROUP BY ALL
),
requests AS (
    SELECT request_id, coalesce(category, '') AS wanted, coalesce(row_limit, 10) AS wanted_rows
    FROM report_requests
    WHERE report_name = 'top_products' AND wanted_rows BETWEEN 0 AND 100
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY revenue DESC, product_id)::INT AS place,
    product_id, product_name, category, revenue::DOUBLE AS net_revenue, quantity
FROM requests JOIN totals ON wanted = '' OR wanted = category
QUALIFY place <= wanted_rows
