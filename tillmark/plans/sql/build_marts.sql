WITH metrics AS (
    SELECT customer_id, (DATE '2024-12-31' - max(sale_date))::INT AS recency,
        count(sale_id) AS frequency, coalesce(sum(net_revenue), 0) AS monetary
    FROM fact_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
-- Values are scaled so that every interpolated quintile edge is a whole number.
edges AS (
    SELECT *,
        quantile_cont((recency * 5)::DOUBLE, [0.2, 0.4, 0.6, 0.8]) OVER everyone AS r_edges,
        quantile_cont((frequency * 5)::DOUBLE, [0.2, 0.4, 0.6, 0.8]) OVER everyone AS f_edges
    FROM metrics
    WINDOW everyone AS ()
),
scores AS (
    SELECT *,
        CASE WHEN recency IS NOT NULL
            THEN 5 - len([edge FOR edge IN r_edges IF round(edge) < recency * 5])::INT END AS r,
        1 + len([edge FOR edge IN f_edges IF round(edge) < frequency * 5])::INT AS f
    FROM edges
),
segments AS (
    SELECT *,
        CASE
            WHEN r >= 4 AND f >= 4 THEN 'Champions'
            WHEN r >= 3 AND f IN (3, 4) THEN 'Leais'
            WHEN r >= 4 AND f <= 2 THEN 'Potencial'
            WHEN r IN (2, 3) AND f IN (2, 3, 4) THEN 'Em Risco'
            ELSE 'Perdidos'
        END AS segment
    FROM scores
),
totals AS (
    SELECT product_id, coalesce(sum(net_revenue), 0) AS revenue
    FROM fact_sales
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT *,
        sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far,
        sum(revenue) OVER () AS overall
    FROM totals
),
classes AS (
    SELECT *,
        round_even((so_far * 100000000)::DOUBLE / nullif(overall * 10000, 0)::DOUBLE, 0) / 100
            AS pct,
        CASE WHEN pct <= 80 THEN 'A' WHEN pct <= 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM running
)
SELECT 'mart' AS section, 'enriched' AS label, count(*) AS row_count FROM fact_sales
UNION ALL SELECT 'mart', 'monthly', count(DISTINCT date_trunc('month', sale_date)) FROM fact_sales
UNION ALL SELECT 'mart', 'rfm', count(*) FROM metrics
UNION ALL SELECT 'mart', 'abc', count(*) FROM totals
UNION ALL
SELECT 'abc_class', label, count(abc_class)
FROM unnest(['A', 'B', 'C']) labels(label) LEFT JOIN classes ON abc_class = label
GROUP BY label
UNION ALL
SELECT 'segment', label, count(segment)
FROM unnest(['Champions', 'Leais', 'Potencial', 'Em Risco', 'Perdidos']) labels(label)
LEFT JOIN segments ON segment = label
GROUP BY label
