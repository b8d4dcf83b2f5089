WITH periods AS (
    SELECT coalesce(sum(net_revenue) FILTER (year(sale_date) = 2024), 0) AS revenue,
        count(*) FILTER (year(sale_date) = 2024) AS transactions,
        coalesce(sum(net_revenue) FILTER (year(sale_date) = 2023), 0) AS earlier
    FROM fact_sales
)
SELECT revenue::DOUBLE AS net_revenue, transactions,
    round_even((revenue * 1000000)::DOUBLE / nullif(transactions * 10000, 0)::DOUBLE, 0) / 100
        AS average_ticket,
    earlier::DOUBLE AS previous_net_revenue,
    coalesce((revenue - earlier) / nullif(earlier, 0), 0) AS growth_rate
FROM periods
