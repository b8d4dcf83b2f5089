WITH months AS (
    SELECT year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
        coalesce(sum(net_revenue), 0) AS revenue, coalesce(sum(gross_profit), 0) AS profit,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, count(sale_id) AS sale_count
    FROM fact_sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT sale_year, sale_month, revenue::DOUBLE AS net_revenue, profit::DOUBLE AS gross_profit,
    quantity, sale_count,
    round_even((revenue * 1000000)::DOUBLE / nullif(sale_count * 10000, 0)::DOUBLE, 0) / 100
        AS average_ticket
FROM months
