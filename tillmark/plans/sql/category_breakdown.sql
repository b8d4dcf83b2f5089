WITH totals AS (
    SELECT category,
        coalesce(sum(net_revenue), 0) AS revenue, coalesce(sum(gross_profit), 0) AS profit
    FROM fact_sales LEFT JOIN dim_product USING (product_id)
    GROUP BY category
)
SELECT category, revenue::DOUBLE AS net_revenue,
    coalesce(revenue / nullif(sum(revenue) OVER (), 0), 0) AS revenue_share,
    profit::DOUBLE AS gross_profit, coalesce(profit / nullif(revenue, 0), 0) AS margin
FROM totals
