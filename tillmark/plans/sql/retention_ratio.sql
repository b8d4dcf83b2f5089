WITH months AS (
    SELECT DISTINCT date_trunc('month', cal_date)::DATE AS month_start FROM dim_calendar
),
counts AS (
    SELECT date_trunc('month', sale_date)::DATE AS bought_in, count(DISTINCT customer_id) AS buyers
    FROM fact_sales
    WHERE sale_date IN (SELECT cal_date FROM dim_calendar)
    GROUP BY ALL
),
pairs AS (
    SELECT month_start, coalesce(buyers, 0) AS previous_buyers,
        coalesce((SELECT buyers FROM counts WHERE bought_in = '2024-11-01'), 0) AS reference_buyers
    FROM months LEFT JOIN counts ON bought_in = month_start - INTERVAL 1 MONTH
)
SELECT *, coalesce(reference_buyers / nullif(previous_buyers, 0), 0) AS retention_ratio
FROM pairs
