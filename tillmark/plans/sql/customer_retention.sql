WITH months AS (
    SELECT DISTINCT date_trunc('month', cal_date)::DATE AS month_start FROM dim_calendar
),
this_month AS (
    SELECT DISTINCT store_id, date_trunc('month', sale_date)::DATE AS month_start, customer_id
    FROM fact_sales
    WHERE customer_id IS NOT NULL AND sale_date IN (SELECT cal_date FROM dim_calendar)
),
month_before AS (
    SELECT store_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, customer_id
    FROM this_month
),
either_month AS (
    SELECT store_id, month_start, this_month.customer_id AS buyer,
        month_before.customer_id AS former
    FROM this_month FULL JOIN month_before USING (store_id, month_start, customer_id)
)
SELECT store_id, month_start, count(buyer) AS buyers, count(former) AS previous_buyers,
    count(*) FILTER (buyer = former) AS retained_buyers,
    coalesce(retained_buyers / nullif(previous_buyers, 0), 0) AS retention
FROM (FROM dim_store, months) LEFT JOIN either_month USING (store_id, month_start)
GROUP BY store_id, month_start
