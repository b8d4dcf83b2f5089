SELECT store_id, sale_date, coalesce(sum(net_revenue), 0)::DOUBLE AS net_revenue,
    coalesce(sum(gross_profit), 0)::DOUBLE AS gross_profit, count(sale_id) AS sale_count
FROM fact_sales
WHERE sale_date IS NOT NULL
GROUP BY store_id, sale_date
