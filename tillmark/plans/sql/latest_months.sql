WITH months AS (
    SELECT year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
        coalesce(sum(net_revenue), 0) AS revenue, coalesce(sum(gross_profit), 0) AS profit,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, count(sale_id) AS sale_count
    FROM fact_sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
requests AS (
    SELECT request_id, coalesce(sale_year, 0) AS wanted_year, coalesce(row_limit, 12) AS wanted_rows
    FROM report_requests
    WHERE report_name = 'monthly' AND wanted_rows BETWEEN 0 AND 100
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY sale_year DESC, sale_month DESC)::INT
        AS place,
    sale_year, sale_month, revenue::DOUBLE AS net_revenue, profit::DOUBLE AS gross_profit,
    sale_count,
    round_even((revenue * 1000000)::DOUBLE / nullif(sale_count * 10000, 0)::DOUBLE, 0) / 100
        AS average_ticket
FROM requests JOIN months ON wanted_year IN (0, sale_year)
QUALIFY place <= wanted_rows
