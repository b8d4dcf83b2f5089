WITH requests AS (
    SELECT request_id,
        TRY_CAST(start_text AS DATE) AS first_day, TRY_CAST(end_text AS DATE) AS last_day,
        coalesce(left(first_day::VARCHAR, 10), '') = coalesce(start_text, '')
            AND coalesce(left(last_day::VARCHAR, 10), '') = coalesce(end_text, '')
            AND least(first_day, last_day, DATE '0001-01-01') = DATE '0001-01-01' AS is_valid
    FROM report_requests
    WHERE report_name = 'kpis'
),
parts AS (
    SELECT request_id,
        coalesce(sum(net_revenue), 0) AS revenue, coalesce(sum(gross_profit), 0) AS profit,
        count(net_revenue) AS priced, count(loaded_at) AS sale_rows,
        count(DISTINCT customer_id) AS customers
    FROM requests
    LEFT JOIN fact_sales
        ON (first_day IS NULL OR sale_date >= first_day)
        AND (last_day IS NULL OR sale_date <= last_day)
    WHERE is_valid
    GROUP BY request_id
)
SELECT request_id, true AS is_valid,
    round_even((revenue * 10000)::DOUBLE / 100, 0) / 100 AS net_revenue,
    round_even((profit * 10000)::DOUBLE / 100, 0) / 100 AS gross_profit,
    CASE WHEN revenue > 0
        THEN round_even((profit * 100000000)::DOUBLE / (revenue * 10000)::DOUBLE, 0) / 100
        ELSE 0 END AS margin_pct,
    round_even((revenue * 10000)::DOUBLE / nullif(priced * 100, 0), 0) / 100 AS average_ticket,
    sale_rows, customers
FROM parts
UNION ALL BY NAME
SELECT request_id, is_valid FROM requests WHERE NOT is_valid
