WITH totals AS (
    SELECT customer_id,
        coalesce(sum(quantity * unit_price * (1 - coalesce(discount, 0))), 0)::DOUBLE
            AS net_revenue,
        count(DISTINCT sale_date)::INT AS purchase_days
    FROM fact_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *, coalesce(net_revenue / nullif(purchase_days, 0), 0) AS average_ticket,
    if(purchase_days > 0, 7.2 * net_revenue, 0) AS lifetime_value
FROM totals
