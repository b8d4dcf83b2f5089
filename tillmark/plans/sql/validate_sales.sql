WITH checked AS (
    SELECT sale_id, sale_date, customer_id, product_id, store_id, seller_id, quantity, discount,
        concat_ws(
            ',',
            CASE WHEN sale_id IS NULL OR sale_date IS NULL
                OR customer_id IS NULL OR product_id IS NULL
                THEN 'null_key' END,
            CASE WHEN quantity <= 0 THEN 'bad_quantity' END,
            CASE WHEN discount < 0 OR discount > 1 THEN 'bad_discount' END,
            CASE WHEN customer_id IS NOT NULL
                AND customer_id NOT IN (SELECT customer_id FROM dim_customer)
                THEN 'unknown_customer' END,
            CASE WHEN product_id IS NOT NULL
                AND product_id NOT IN (SELECT product_id FROM dim_product)
                THEN 'unknown_product' END,
            CASE WHEN store_id IS NOT NULL
                AND store_id NOT IN (SELECT store_id FROM dim_store)
                THEN 'unknown_store' END,
            CASE WHEN seller_id IS NOT NULL
                AND seller_id NOT IN (SELECT seller_id FROM dim_seller)
                THEN 'unknown_seller' END
        ) AS reasons
    FROM fact_sales
)
SELECT * FROM checked WHERE reasons <> ''
