WITH lines AS (
    SELECT *, min(sale_date) OVER (PARTITION BY customer_id) AS first_purchase_date
    FROM fact_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
),
cells AS (
    SELECT date_trunc('month', first_purchase_date)::DATE AS cohort_month,
        date_diff('month', first_purchase_date, sale_date)::INT AS cohort_index,
        count(DISTINCT customer_id) AS customers,
        coalesce(sum(quantity * unit_price), 0)::DOUBLE AS gross_revenue
    FROM lines
    GROUP BY ALL
)
SELECT cohort_month, cohort_index, customers,
    first(customers) OVER (PARTITION BY cohort_month ORDER BY cohort_index) AS cohort_size,
    customers / cohort_size AS retention, gross_revenue
FROM cells
