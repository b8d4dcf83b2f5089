WITH lines AS (
    SELECT *, year(sale_date)::INT AS sale_year
    FROM fact_sales LEFT JOIN dim_store USING (store_id) LEFT JOIN dim_product USING (product_id)
),
totals AS (
    SELECT grouping(sale_year) = 1 AS all_years, grouping(region_name) = 1 AS all_regions,
        grouping(category) = 1 AS all_categories, sale_year, region_name, category,
        coalesce(sum(quantity * unit_price), 0) AS gross,
        coalesce(sum(quantity * unit_price * (1 - coalesce(discount, 0))), 0) AS net,
        coalesce(sum(quantity * unit_cost), 0) AS goods_cost,
        count(DISTINCT sale_id) AS receipts
    FROM lines
    GROUP BY CUBE (sale_year, region_name, category)
    HAVING count(*) > 0
)
SELECT all_years, all_regions, all_categories, sale_year, region_name, category,
    gross::DOUBLE AS gross_revenue, net::DOUBLE AS net_revenue,
    (net - goods_cost)::DOUBLE AS gross_profit,
    coalesce((net - goods_cost) / nullif(net, 0), 0) AS gross_margin,
    receipts, coalesce(gross / nullif(receipts, 0), 0) AS average_order_value
FROM totals
