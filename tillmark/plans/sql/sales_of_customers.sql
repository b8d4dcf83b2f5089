SELECT sale_id, sale_date, customer_id, product_id, quantity, net_revenue
FROM fact_sales
WHERE customer_id IN (SELECT customer_id FROM dim_customer WHERE lower(status) = 'ativo')
