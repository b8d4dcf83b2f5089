SELECT sale_id, customer_id, product_id, sale_date,
    CASE WHEN customer_id IS NOT NULL THEN min(sale_date) OVER (PARTITION BY customer_id) END
        AS first_purchase_date,
    coalesce(sale_date = first_purchase_date, false) AS is_first_day
FROM fact_sales
