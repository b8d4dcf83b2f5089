WITH metrics AS (
    SELECT customer_id, (DATE '2024-12-31' - max(sale_date))::INT AS recency,
        count(sale_id) AS frequency, coalesce(sum(net_revenue), 0) AS monetary
    FROM fact_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
    coalesce((recency - avg(recency) OVER ()) / nullif(stddev_pop(recency) OVER (), 0), 0)
        AS recency_z,
    coalesce((frequency - avg(frequency) OVER ()) / nullif(stddev_pop(frequency) OVER (), 0), 0)
        AS frequency_z,
    coalesce((monetary - avg(monetary) OVER ()) / nullif(stddev_pop(monetary) OVER (), 0), 0)
        AS monetary_z
FROM metrics
WHERE recency IS NOT NULL
