WITH split AS (
    SELECT line_id, file_name, string_split(header_line, ',') AS names,
        regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_formed,
        [
            nullif(trim(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ' '), '')
            FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM sales_feed
),
texts AS (
    SELECT *,
        [
            'ID_Venda', 'Data_Venda', 'ID_Cliente', 'ID_Produto', 'Quantidade',
            'Receita_Liquida', 'Lucro_Bruto'
        ] AS wanted,
        [fields[list_position(names, header)] FOR header IN wanted] AS raw
    FROM split
),
shaped AS (
    SELECT *,
        [regexp_extract(text, '^-?[0-9]+$') FOR text IN raw] AS integers,
        [regexp_extract(text, '^-?[0-9]+(\.[0-9]{1,4})?$') FOR text IN raw] AS amounts,
        regexp_extract(raw[2], '^([0-9]{4}-[0-9]{2}-[0-9]{2})( |$)', 1) AS day_text
    FROM texts
),
typed AS (
    SELECT *,
        TRY_CAST(integers[1] AS BIGINT) AS sale_id,
        CASE WHEN day_text >= '0001' THEN TRY_CAST(day_text AS DATE) END AS sale_date,
        TRY_CAST(integers[3] AS BIGINT) AS customer_id,
        TRY_CAST(integers[4] AS BIGINT) AS product_id,
        TRY_CAST(integers[5] AS INT) AS quantity,
        TRY_CAST(amounts[6] AS DECIMAL(18, 4)) AS net_revenue,
        TRY_CAST(amounts[7] AS DECIMAL(18, 4)) AS gross_profit
    FROM shaped
),
lines AS (
    SELECT *,
        CASE
            WHEN NOT list_has_all(names, wanted) THEN 'missing_column'
            WHEN well_formed IS NOT TRUE OR len(fields) <> len(names) THEN 'malformed'
            WHEN [text IS NULL FOR text IN raw] <> [
                sale_id IS NULL, sale_date IS NULL, customer_id IS NULL, product_id IS NULL,
                quantity IS NULL, net_revenue IS NULL, gross_profit IS NULL
            ] THEN 'bad_value'
            ELSE 'ok'
        END AS outcome
    FROM typed
)
SELECT line_id, outcome, sale_id, sale_date, customer_id, product_id, quantity,
    net_revenue, gross_profit
FROM lines
WHERE outcome = 'ok'
UNION ALL BY NAME
SELECT line_id, outcome FROM lines WHERE outcome <> 'ok'
