WITH parts AS (
    SELECT coalesce(sum(net_revenue), 0) AS revenue, coalesce(sum(gross_profit), 0) AS profit,
        count(net_revenue) AS priced, count(*) AS sale_rows,
        count(DISTINCT customer_id) AS customers
    FROM fact_sales
    WHERE year(sale_date) = 2024
)
SELECT round_even((revenue * 10000)::DOUBLE / 100, 0) / 100 AS net_revenue,
    round_even((profit * 10000)::DOUBLE / 100, 0) / 100 AS gross_profit,
    CASE WHEN revenue > 0
        THEN round_even((profit * 100000000)::DOUBLE / (revenue * 10000)::DOUBLE, 0) / 100
        ELSE 0 END AS margin_pct,
    round_even((revenue * 10000)::DOUBLE / nullif(priced * 100, 0), 0) / 100 AS average_ticket,
    sale_rows, customers
FROM parts
