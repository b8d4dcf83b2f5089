WITH lines AS (
    SELECT *, min(sale_date) OVER (PARTITION BY customer_id) AS first_purchase_date
    FROM fact_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT customer_id, date_trunc('month', sale_date)::DATE AS month_start, first_purchase_date,
    max(sale_date) AS last_sale_date,
    date_diff('month', first_purchase_date, max(sale_date))::INT AS cohort_index
FROM lines
GROUP BY customer_id, month_start, first_purchase_date
