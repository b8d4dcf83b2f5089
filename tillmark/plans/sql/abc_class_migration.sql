WITH totals AS (
    SELECT year(sale_date)::INT AS sale_year, product_id, coalesce(sum(net_revenue), 0) AS revenue
    FROM fact_sales
    WHERE product_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT *,
        sum(revenue) OVER (PARTITION BY sale_year ORDER BY revenue DESC, product_id) AS so_far,
        sum(revenue) OVER (PARTITION BY sale_year) AS overall
    FROM totals
),
classes AS (
    SELECT *,
        round_even((so_far * 100000000)::DOUBLE / nullif(overall * 10000, 0)::DOUBLE, 0) / 100
            AS pct,
        CASE WHEN pct <= 80 THEN 'A' WHEN pct <= 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM running
)
SELECT coalesce(earlier.abc_class, 'None') AS from_class,
    coalesce(later.abc_class, 'None') AS to_class,
    count(*) AS products,
    coalesce(sum(earlier.revenue), 0)::DOUBLE AS from_revenue,
    coalesce(sum(later.revenue), 0)::DOUBLE AS to_revenue
FROM (FROM classes WHERE sale_year = 2023) earlier
FULL JOIN (FROM classes WHERE sale_year = 2024) later USING (product_id)
GROUP BY ALL
