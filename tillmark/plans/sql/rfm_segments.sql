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
        quantile_cont((frequency * 5)::DOUBLE, [0.2, 0.4, 0.6, 0.8]) OVER everyone AS f_edges,
        quantile_cont((monetary * 50000)::DOUBLE, [0.2, 0.4, 0.6, 0.8]) OVER everyone AS m_edges
    FROM metrics
    WINDOW everyone AS ()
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
)
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
    r AS r_score, f AS f_score, m AS m_score, r::VARCHAR || f || m AS rfm_code, segment
FROM segments
