WITH totals AS (
    SELECT store_id, product_id, coalesce(sum(quantity * unit_price), 0) AS gross,
        sum(gross) OVER (PARTITION BY store_id ORDER BY gross DESC) AS so_far,
        sum(gross) OVER (PARTITION BY store_id) AS overall
    FROM fact_sales
    GROUP BY store_id, product_id
)
SELECT store_id, product_id, gross::DOUBLE AS gross_revenue,
    coalesce(so_far / nullif(overall, 0), 0) AS cumulative_share,
    CASE
        WHEN (so_far - 0.80 * overall) * sign(overall) <= 0 THEN 'A - 80%'
        WHEN (so_far - 0.95 * overall) * sign(overall) <= 0 THEN 'B - 15%'
        ELSE 'C - 5%'
    END AS abc_class
FROM totals
