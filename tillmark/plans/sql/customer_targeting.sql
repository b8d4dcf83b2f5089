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
),
worth AS (
    SELECT customer_id, max(sale_date) AS last_sale_date, sum(gross_profit) AS profit,
        coalesce(sum(quantity * unit_price * (1 - coalesce(discount, 0))), 0)
            * (last_sale_date IS NOT NULL)::INT AS base
    FROM fact_sales
    GROUP BY customer_id
),
home_stores AS (
    SELECT DISTINCT ON (customer_id) customer_id, store_id AS home_store_id
    FROM fact_sales
    WHERE store_id IS NOT NULL
    GROUP BY customer_id, store_id
    ORDER BY coalesce(sum(net_revenue), 0) DESC, store_id
),
favourites AS (
    SELECT DISTINCT ON (customer_id) customer_id, category AS favourite_category
    FROM fact_sales JOIN dim_product USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    ORDER BY coalesce(sum(net_revenue), 0) DESC, category
),
everyone AS (
    SELECT customer_id, count_if(lower(status) IS NOT DISTINCT FROM 'ativo') > 0 AS is_active
    FROM (SELECT customer_id, status FROM dim_customer UNION SELECT customer_id, NULL FROM metrics)
    GROUP BY customer_id
)
SELECT customer_id, is_active, segment, 7.2 * base::DOUBLE AS lifetime_value, last_sale_date,
    coalesce(profit, 0)::DOUBLE AS gross_profit, home_store_id, favourite_category,
    CASE WHEN is_active AND segment IS NOT NULL THEN
        row_number() OVER (PARTITION BY is_active, segment ORDER BY base DESC, customer_id)
    END AS contact_order
FROM everyone
    LEFT JOIN segments USING (customer_id)
    LEFT JOIN worth USING (customer_id)
    LEFT JOIN home_stores USING (customer_id)
    LEFT JOIN favourites USING (customer_id)
