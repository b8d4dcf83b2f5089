WITH months AS (
    SELECT DISTINCT date_trunc('month', cal_date)::DATE AS month_start FROM dim_calendar
),
lines AS (
    SELECT product_id, date_trunc('month', sale_date)::DATE AS month_start,
        quantity * unit_price AS amount
    FROM fact_sales
    WHERE sale_date IN (SELECT cal_date FROM dim_calendar)
),
series AS (
    SELECT product_id, month_start, coalesce(sum(amount), 0) AS gross
    FROM (FROM dim_product, months) LEFT JOIN lines USING (product_id, month_start)
    GROUP BY ALL
),
pairs AS (
    SELECT this.*, coalesce(prior_month.gross, 0) AS base, this.gross - base AS rise
    FROM series this
    LEFT JOIN series prior_month
        ON prior_month.product_id = this.product_id
        AND prior_month.month_start = this.month_start - INTERVAL 1 MONTH
)
SELECT product_id, month_start, gross::DOUBLE AS gross_revenue, base::DOUBLE AS previous_revenue,
    coalesce(rise / nullif(base, 0), 0) AS growth,
    CASE WHEN growth > 0 THEN 'Verde' WHEN growth < 0 THEN 'Vermelho' ELSE 'Cinza' END
        AS growth_color,
    CASE
        WHEN (20 * rise - base) * sign(base) > 0 THEN '▲'
        WHEN (20 * rise + base) * sign(base) < 0 THEN '▼'
        ELSE '►'
    END AS trend_icon
FROM pairs
