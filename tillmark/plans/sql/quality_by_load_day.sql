WITH numbered AS (
    SELECT *, loaded_at::DATE AS load_date,
        row_number() OVER (
            PARTITION BY sale_id, sale_date, customer_id, product_id, store_id, seller_id, quantity,
                unit_price, unit_cost, discount, discount_pct, net_revenue, gross_profit
            ORDER BY loaded_at
        ) AS copy_number
    FROM fact_sales
)
SELECT load_date, count(*) AS row_count,
    count(*) FILTER (sale_date < load_date) AS late_rows,
    max(load_date - sale_date)::INT AS max_delay_days,
    count(*) FILTER (
        sale_id IS NULL OR sale_date IS NULL OR customer_id IS NULL OR product_id IS NULL
    ) AS null_key_rows,
    count(*) FILTER (quantity <= 0 OR discount < 0 OR discount > 1) AS out_of_range_rows,
    count(*) FILTER (copy_number > 1) AS repeated_rows
FROM numbered
GROUP BY load_date
