WITH signups AS (
    SELECT customer_id FROM dim_customer WHERE signup_date BETWEEN '2024-12-01' AND '2024-12-31'
)
SELECT store_id, count(DISTINCT customer_id) AS buyers,
    count(DISTINCT customer_id) FILTER (customer_id IN (FROM signups)) AS new_customers
FROM fact_sales
GROUP BY store_id
