WITH cells AS (
    SELECT 'fact_sales' AS table_name, *
    FROM (
        SELECT coalesce(list(nullif(COLUMNS(*)::VARCHAR, '')), []) AS "\0"
        FROM (SELECT * EXCLUDE (loaded_at) FROM fact_sales)
    ) UNPIVOT (texts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_calendar' AS table_name, *
    FROM (
        SELECT coalesce(list(nullif(COLUMNS(*)::VARCHAR, '')), []) AS "\0"
        FROM dim_calendar
    ) UNPIVOT (texts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_product' AS table_name, *
    FROM (
        SELECT coalesce(list(nullif(COLUMNS(*)::VARCHAR, '')), []) AS "\0"
        FROM dim_product
    ) UNPIVOT (texts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_store' AS table_name, *
    FROM (
        SELECT coalesce(list(nullif(COLUMNS(*)::VARCHAR, '')), []) AS "\0"
        FROM dim_store
    ) UNPIVOT (texts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_customer' AS table_name, *
    FROM (
        SELECT coalesce(list(nullif(COLUMNS(*)::VARCHAR, '')), []) AS "\0"
        FROM dim_customer
    ) UNPIVOT (texts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_seller' AS table_name, *
    FROM (
        SELECT coalesce(list(nullif(COLUMNS(*)::VARCHAR, '')), []) AS "\0"
        FROM dim_seller
    ) UNPIVOT (texts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, len(texts) AS row_count, list_count(texts) AS filled_count,
    list_unique(texts)::BIGINT AS distinct_count,
    CASE WHEN column_name IN ('product_name', 'category', 'store_name', 'region_name', 'status')
        THEN coalesce(list_sum([length(text) FOR text IN texts]), 0)::BIGINT END AS text_length
FROM cells
