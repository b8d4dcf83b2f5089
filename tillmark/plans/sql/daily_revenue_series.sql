WITH days AS (
    SELECT store_id, sale_date AS ds, coalesce(sum(net_revenue), 0)::DOUBLE AS y
    FROM fact_sales
    WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, ds, y, count(holiday_date) > 0 AS is_holiday,
    string_agg(holiday_name, ',' ORDER BY holiday_name) AS holiday_names
FROM days LEFT JOIN dim_holiday ON holiday_date = ds
GROUP BY store_id, ds, y
