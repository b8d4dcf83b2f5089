WITH winners AS (
    SELECT DISTINCT ON (sale_id, product_id) *
    FROM sale_corrections
    ORDER BY sale_id, product_id, corrected_at DESC, correction_id DESC
)
SELECT sale_id, product_id, sale_date, customer_id, quantity, net_revenue, gross_profit,
    false AS is_corrected
FROM fact_sales ANTI JOIN winners USING (sale_id, product_id)
UNION ALL
SELECT sale_id, product_id, sale_date, customer_id, quantity, net_revenue, gross_profit, true
FROM winners
WHERE NOT is_void
