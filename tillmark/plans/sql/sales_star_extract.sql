WITH customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, status, signup_date
    FROM dim_customer
    ORDER BY customer_id, signup_date DESC NULLS LAST, status NULLS LAST
)
SELECT sale_id, sale_date, customer_id, product_id, net_revenue,
    product_name, category, region_name, hire_date, status, signup_date
FROM fact_sales
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_seller USING (seller_id)
LEFT JOIN customers USING (customer_id)
