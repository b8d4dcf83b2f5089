SELECT customer_id, (DATE '2024-12-31' - max(sale_date))::INT AS recency,
    count(sale_id) AS frequency, coalesce(sum(net_revenue), 0)::DOUBLE AS monetary
FROM fact_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
