SELECT DISTINCT category FROM dim_product
