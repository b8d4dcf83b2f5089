SELECT store_id, cal_date, coalesce(sum(quantity * unit_price), 0)::DOUBLE AS gross_revenue,
    count(sale_date) AS sale_rows
FROM (FROM dim_store, dim_calendar)
LEFT JOIN (SELECT *, sale_date AS cal_date FROM fact_sales) USING (store_id, cal_date)
GROUP BY ALL
