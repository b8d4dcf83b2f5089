SELECT customer_id, max(sale_date) AS last_sale_date,
    (DATE '2024-12-31' - max(sale_date))::INT AS recency,
    count(sale_id) AS frequency, coalesce(sum(net_revenue), 0)::DOUBLE AS monetary,
    CASE
        WHEN min(loaded_at) >= '2024-12-01' THEN 'inserted'
        WHEN max(loaded_at) >= '2024-12-01' THEN 'updated'
        ELSE 'unchanged'
    END AS merge_outcome
FROM fact_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
