SELECT customer_id, min(sale_date) AS first_purchase_date, max(sale_date) AS last_purchase_date,
    count(DISTINCT sale_date)::INT AS purchase_days, count(sale_id) AS frequency,
    coalesce(sum(net_revenue), 0)::DOUBLE AS monetary
FROM fact_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
