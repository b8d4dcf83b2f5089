SELECT sale_date::VARCHAR AS sale_day, coalesce(sum(net_revenue), 0)::DOUBLE AS net_revenue,
    coalesce(sum(gross_profit), 0)::DOUBLE AS gross_profit, count(sale_id) AS sale_count
FROM fact_sales
WHERE year(sale_date) = 2024
GROUP BY sale_date
