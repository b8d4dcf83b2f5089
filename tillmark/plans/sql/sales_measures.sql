WITH totals AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS month_start,
        coalesce(sum(quantity * unit_price), 0) AS gross,
        coalesce(sum(quantity * unit_price * (1 - coalesce(discount, 0))), 0) AS net,
        coalesce(sum(quantity * unit_cost), 0) AS goods_cost,
        count(DISTINCT sale_id) AS receipts, count(*) AS sale_rows
    FROM fact_sales
    GROUP BY ALL
)
SELECT store_id, month_start, gross::DOUBLE AS gross_revenue, net::DOUBLE AS net_revenue,
    goods_cost::DOUBLE AS total_cost, (net - goods_cost)::DOUBLE AS gross_profit,
    coalesce((net - goods_cost) / nullif(net, 0), 0) AS gross_margin,
    coalesce(gross / nullif(receipts, 0), 0) AS average_order_value, sale_rows
FROM totals
