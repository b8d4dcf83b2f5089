WITH winners AS (
    SELECT DISTINCT ON (sale_id, product_id) *
    FROM sale_corrections
    ORDER BY sale_id, product_id, corrected_at DESC, correction_id DESC
),
lines AS (
    SELECT 'before' AS side, * FROM fact_sales
    UNION ALL BY NAME
    SELECT 'after' AS side, * FROM fact_sales ANTI JOIN winners USING (sale_id, product_id)
    UNION ALL BY NAME
    SELECT 'after' AS side, * FROM winners WHERE NOT is_void
),
metrics AS (
    SELECT side, customer_id, (DATE '2024-12-31' - max(sale_date))::INT AS recency,
        count(sale_id) AS frequency, coalesce(sum(net_revenue), 0) AS monetary
    FROM lines
    WHERE customer_id IS NOT NULL
    GROUP BY side, customer_id
),
-- Values are scaled so that every interpolated quintile edge is a whole number.
edges AS (
    SELECT *,
        quantile_cont((recency * 5)::DOUBLE, [0.2, 0.4, 0.6, 0.8]) OVER everyone AS r_edges,
        quantile_cont((frequency * 5)::DOUBLE, [0.2, 0.4, 0.6, 0.8]) OVER everyone AS f_edges,
        quantile_cont((monetary * 50000)::DOUBLE, [0.2, 0.4, 0.6, 0.8]) OVER everyone AS m_edges
    FROM metrics
    WINDOW everyone AS (PARTITION BY side)
),
scores AS (
    SELECT *,
        CASE WHEN recency IS NOT NULL
            THEN 5 - len([edge FOR edge IN r_edges IF round(edge) < recency * 5])::INT END AS r,
        1 + len([edge FOR edge IN f_edges IF round(edge) < frequency * 5])::INT AS f,
        1 + len([edge FOR edge IN m_edges IF round(edge) < monetary * 50000])::INT AS m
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
products AS (
    SELECT side, product_id, coalesce(sum(net_revenue), 0) AS revenue,
        coalesce(sum(quantity), 0)::BIGINT AS units
    FROM lines
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *,
        sum(revenue) OVER (PARTITION BY side ORDER BY revenue DESC, product_id) AS so_far,
        sum(revenue) OVER (PARTITION BY side) AS overall,
        round_even((so_far * 100000000)::DOUBLE / nullif(overall * 10000, 0)::DOUBLE, 0) / 100
            AS pct
    FROM products
),
items AS (
    SELECT side, 'monthly' AS mart, strftime(sale_date, '%Y-%m') AS item,
        coalesce(sum(net_revenue), 0) AS revenue, count(sale_id) AS volume,
        NULL::INT AS recency, NULL::VARCHAR AS label
    FROM lines
    WHERE sale_date IS NOT NULL
    GROUP BY side, item
    UNION ALL
    SELECT side, 'rfm', customer_id::VARCHAR, monetary, frequency, recency, segment FROM segments
    UNION ALL
    SELECT side, 'abc', product_id::VARCHAR, revenue, units, NULL,
        CASE WHEN pct <= 80 THEN 'A' WHEN pct <= 95 THEN 'B' ELSE 'C' END
    FROM shares
)
SELECT mart, item,
    CASE
        WHEN b.side IS NULL THEN 'inserted'
        WHEN a.side IS NULL THEN 'deleted'
        WHEN b.revenue <> a.revenue OR b.volume <> a.volume
            OR b.recency IS DISTINCT FROM a.recency OR b.label <> a.label THEN 'updated'
        ELSE 'unchanged'
    END AS change,
    b.revenue::DOUBLE AS revenue_before, a.revenue::DOUBLE AS revenue_after,
    b.volume AS volume_before, a.volume AS volume_after,
    b.recency AS recency_before, a.recency AS recency_after,
    b.label AS label_before, a.label AS label_after
FROM (FROM items WHERE side = 'before') AS b
    FULL JOIN (FROM items WHERE side = 'after') AS a USING (mart, item)
