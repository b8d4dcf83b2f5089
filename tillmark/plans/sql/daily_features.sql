SELECT sale_date, coalesce(sum(net_revenue), 0)::DOUBLE AS net_revenue,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, count(sale_id) AS sale_count,
    coalesce(avg(discount_pct), 0) AS mean_discount_pct,
    coalesce(sum(net_revenue) / nullif(count(sale_id), 0), 0) AS average_ticket,
    (isodow(sale_date) - 1)::INT AS weekday, day(sale_date)::INT AS day_of_month
FROM fact_sales
WHERE sale_date IS NOT NULL
GROUP BY sale_date
