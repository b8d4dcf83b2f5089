WITH totals AS (
    SELECT product_id, coalesce(sum(net_revenue), 0) AS revenue
    FROM fact_sales
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT *,
        sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far,
        sum(revenue) OVER () AS overall
    FROM totals
),
classes AS (
    SELECT *,
        round_even((so_far * 100000000)::DOUBLE / nullif(overall * 10000, 0)::DOUBLE, 0) / 100
            AS pct,
        CASE WHEN pct <= 80 THEN 'A' WHEN pct <= 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM running
)
SELECT abc_class, count(*) AS products FROM classes GROUP BY abc_class
