WITH costs AS (
    SELECT product_id, year(sale_date)::INT AS sale_year,
        coalesce(sum(quantity * unit_cost), 0)::DOUBLE AS total_cost
    FROM fact_sales
    WHERE product_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
),
stock AS (SELECT product_id, avg(stock_value) AS average_stock FROM fact_inventory GROUP BY ALL)
SELECT *, coalesce(total_cost / nullif(average_stock, 0), 0) AS turnover,
    coalesce(365 / nullif(turnover, 0), 0) AS inventory_days
FROM costs LEFT JOIN stock USING (product_id)
