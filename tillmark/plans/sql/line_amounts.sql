WITH lines AS (
    SELECT *, quantity * unit_price AS gross, gross * coalesce(discount, 0) AS reduction,
        coalesce(net_revenue, gross - reduction) AS net, quantity * unit_cost AS goods_cost
    FROM fact_sales
)
SELECT sale_id, product_id, gross::DOUBLE AS gross_revenue, reduction::DOUBLE AS discount_amount,
    net::DOUBLE AS net_revenue, goods_cost::DOUBLE AS total_cost,
    coalesce(gross_profit, net - goods_cost)::DOUBLE AS gross_profit
FROM lines
