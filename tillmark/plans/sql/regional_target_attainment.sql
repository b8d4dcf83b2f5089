WITH months AS (
    SELECT DISTINCT date_trunc('month', cal_date)::DATE AS month_start FROM dim_calendar
),
lines AS (
    SELECT seller_id, date_trunc('month', sale_date)::DATE AS month_start,
        quantity * unit_price AS amount
    FROM fact_sales
    WHERE sale_date IN (SELECT cal_date FROM dim_calendar)
),
per_seller AS (
    SELECT seller_id, store_id, month_start, monthly_target, sum(amount) AS amount
    FROM (FROM dim_seller, months) LEFT JOIN lines USING (seller_id, month_start)
    GROUP BY ALL
),
totals AS (
    SELECT region_name, month_start, count(*) AS sellers, coalesce(sum(amount), 0) AS gross,
        coalesce(sum(monthly_target), 0) AS monthly_target
    FROM per_seller LEFT JOIN dim_store USING (store_id)
    GROUP BY ALL
)
SELECT region_name, month_start, sellers, gross::DOUBLE AS gross_revenue,
    monthly_target::DOUBLE AS monthly_target,
    coalesce(gross / nullif(monthly_target, 0), 0) AS attainment,
    CASE
        WHEN monthly_target <> 0 AND (gross - monthly_target) * sign(monthly_target) >= 0
            THEN 'Meta Atingida'
        WHEN monthly_target <> 0 AND (gross - 0.9 * monthly_target) * sign(monthly_target) >= 0
            THEN 'Próximo da Meta'
        ELSE 'Abaixo da Meta'
    END AS target_status
FROM totals
