WITH lines AS (
    SELECT product_id, sale_date AS cal_date,
        quantity * unit_price AS amount
    FROM fact_sales
    WHERE sale_date IN (SELECT cal_date FROM dim_calendar)
),
series AS (
    SELECT product_id, cal_date, sum(amount) AS gross
    FROM (
        FROM lines
        UNION ALL
        SELECT product_id, cal_date, 0
        FROM (SELECT DISTINCT product_id FROM lines), dim_calendar
    )
    GROUP BY ALL
),
points AS (SELECT *, cal_date - (SELECT min(cal_date) FROM dim_calendar) AS x FROM series)
SELECT product_id, if(count(*) > 1, regr_slope(gross, x), 0) AS slope,
    avg(gross) - slope * avg(x) AS intercept, intercept + slope * max(x) AS trend_value
FROM points
GROUP BY product_id
