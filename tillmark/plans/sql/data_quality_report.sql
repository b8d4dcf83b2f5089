SELECT 'fact_sales' AS table_name, 'sale_id' AS column_name, 'null_key' AS rule,
    count(*) - count(sale_id) AS violations, count(*) AS checked_rows
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'sale_date', 'null_key', count(*) - count(sale_date), count(*)
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'customer_id', 'null_key', count(*) - count(customer_id), count(*)
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'product_id', 'null_key', count(*) - count(product_id), count(*)
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'store_id', 'null_key', count(*) - count(store_id), count(*)
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'seller_id', 'null_key', count(*) - count(seller_id), count(*)
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'quantity', 'out_of_range', count(*) FILTER (quantity <= 0),
    count(*)
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'discount', 'out_of_range', count(*) FILTER (discount < 0 OR discount > 1),
    count(*)
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'sale_date', 'orphan_key',
    count(sale_date) FILTER (sale_date NOT IN (SELECT cal_date FROM dim_calendar)), count(*)
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'customer_id', 'orphan_key',
    count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM dim_customer)), count(*)
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'product_id', 'orphan_key',
    count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM dim_product)), count(*)
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'store_id', 'orphan_key',
    count(store_id) FILTER (store_id NOT IN (SELECT store_id FROM dim_store)), count(*)
FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'seller_id', 'orphan_key',
    count(seller_id) FILTER (seller_id NOT IN (SELECT seller_id FROM dim_seller)), count(*)
FROM fact_sales
UNION ALL
SELECT 'dim_calendar', 'cal_date', 'duplicate_key',
    count(*) - count(DISTINCT cal_date), count(*)
FROM dim_calendar
UNION ALL
SELECT 'dim_customer', 'customer_id', 'duplicate_key',
    count(*) - count(DISTINCT customer_id), count(*)
FROM dim_customer
UNION ALL
SELECT 'dim_product', 'product_id', 'duplicate_key',
    count(*) - count(DISTINCT product_id), count(*)
FROM dim_product
UNION ALL
SELECT 'dim_store', 'store_id', 'duplicate_key',
    count(*) - count(DISTINCT store_id), count(*)
FROM dim_store
UNION ALL
SELECT 'dim_seller', 'seller_id', 'duplicate_key',
    count(*) - count(DISTINCT seller_id), count(*)
FROM dim_seller
