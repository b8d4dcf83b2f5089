SELECT sale_id, sale_date, customer_id, product_id, net_revenue, gross_profit,
    year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
    (isodow(sale_date) - 1)::INT AS weekday,
    round_even(
        (gross_profit::DECIMAL(38, 4) * 100000000)::DOUBLE
            / nullif(net_revenue::DECIMAL(38, 4) * 10000, 0)::DOUBLE,
        0
    ) / 100 AS margin_pct
FROM fact_sales
