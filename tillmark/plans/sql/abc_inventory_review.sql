WITH totals AS (
    SELECT year(sale_date)::INT AS sale_year, product_id, coalesce(sum(net_revenue), 0) AS revenue,
        coalesce(sum(quantity * unit_cost), 0) AS goods_cost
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
),
stock AS (SELECT product_id, avg(stock_value) AS stock FROM fact_inventory GROUP BY product_id)
SELECT sale_year, abc_class, count(*) AS products, count(*) - count(stock) AS unstocked_products,
    sum(goods_cost)::DOUBLE AS total_cost, coalesce(sum(stock), 0) AS stock_value,
    coalesce(365 * sum(stock) / nullif(sum(goods_cost), 0), 0) AS inventory_days
FROM classes LEFT JOIN stock USING (product_id)
GROUP BY sale_year, abc_class
