WITH days AS (SELECT last_day(make_date(2024, n, 1)) AS as_of FROM range(1, 13) months(n)),
metrics AS (
    SELECT as_of, customer_id, (as_of - max(sale_date))::INT AS recency,
        count(sale_id) AS frequency, coalesce(sum(net_revenue), 0) AS monetary
    FROM fact_sales JOIN days ON sale_date <= as_of
    WHERE customer_id IS NOT NULL
    GROUP BY as_of, customer_id
),
-- Values are scaled so that every interpolated quintile edge is a whole number.
edges AS (
    SELECT *,
        quantile_cont((recency * 5)::DOUBLE, [0.2, 0.4, 0.6, 0.8]) OVER everyone AS r_edges,
        quantile_cont((frequency * 5)::DOUBLE, [0.2, 0.4, 0.6, 0.8]) OVER everyone AS f_edges
    FROM metrics
    WINDOW everyone AS (PARTITION BY as_of)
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
)
SELECT as_of, segment, count(*) AS customers, sum(monetary)::DOUBLE AS monetary
FROM segments
GROUP BY as_of, segment
