WITH lines AS (
    SELECT *, quantity * unit_price * (1 - coalesce(discount, 0)) AS computed,
        net_revenue - computed AS gap
    FROM fact_sales
)
SELECT store_id, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS sale_rows,
    count(gap) AS compared_rows, count(*) FILTER (abs(gap) > 0.01) AS mismatched_rows,
    coalesce(sum(net_revenue) FILTER (gap IS NOT NULL), 0)::DOUBLE AS stored_net,
    coalesce(sum(computed) FILTER (gap IS NOT NULL), 0)::DOUBLE AS computed_net,
    coalesce(sum(gap), 0)::DOUBLE AS difference
FROM lines
GROUP BY ALL
