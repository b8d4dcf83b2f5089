"""Schema definitions for the tables that the library reads and writes."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SchemaError(ValueError):
    """Raised when a table is missing a required column."""


@dataclass(frozen=True)
class Table:
    """A table's name and declared schema.

    The back office exports the same tables in Portuguese. `export_name` is the table's name in
    those exports, and `export_headers` holds table-specific overrides of `EXPORT_HEADERS`.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    export_name: str | None = None
    export_headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        """The columns that must be present to pass schema validation."""
        return [column for column in self.columns if column not in self.optional]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def renames(self) -> dict[str, str]:
        """The mapping from export headers to this table's column names."""
        headers = {**EXPORT_HEADERS, **self.export_headers}
        return {
            header: column
            for header, column in headers.items()
            if column in self.columns
        }


# Maps Portuguese export headers to canonical column names.
EXPORT_HEADERS = {
    "ID_Venda": "sale_id",
    "Data_Venda": "sale_date",
    "ID_Cliente": "customer_id",
    "ID_Produto": "product_id",
    "ID_Loja": "store_id",
    "ID_Vendedor": "seller_id",
    "Quantidade": "quantity",
    "Valor_Unitario": "unit_price",
    "Custo_Unitario": "unit_cost",
    "Desconto": "discount",
    "Desconto_Pct": "discount_pct",
    "Receita_Liquida": "net_revenue",
    "Lucro_Bruto": "gross_profit",
    "Nome_Produto": "product_name",
    "Categoria": "category",
    "Data_Nascimento": "birth_date",
    "Data_Cadastro": "signup_date",
    "Status": "status",
    "Data_Admissao": "hire_date",
    "Meta_Mensal": "monthly_target",
    "Nome_Loja": "store_name",
    "Regiao": "region_name",
    "Data_Abertura": "open_date",
    "Valor_Estoque": "stock_value",
    "Ano": "sale_year",
    "Mes": "sale_month",
    "Dia_Semana": "weekday",
    "Margem_Pct": "margin_pct",
    "Qtd_Vendas": "sale_count",
    "Ticket_Medio": "average_ticket",
    "Recencia": "recency",
    "Frequencia": "frequency",
    "Monetario": "monetary",
    "R_Score": "r_score",
    "F_Score": "f_score",
    "M_Score": "m_score",
    "RFM_Score": "rfm_code",
    "Segmento_RFM": "segment",
    "Receita_Acumulada": "cumulative_revenue",
    "Pct_Acumulado": "cumulative_pct",
    "Classe_ABC": "abc_class",
}

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(28,4)"

SALE_COLUMNS = {
    "sale_id": "bigint",
    "sale_date": "date",
    "customer_id": "bigint",
    "product_id": "bigint",
    "store_id": "bigint",
    "seller_id": "bigint",
    "quantity": "int",
    "unit_price": "decimal(12,2)",
    "unit_cost": "decimal(14,4)",
    "discount": "decimal(5,4)",
    "discount_pct": "decimal(5,2)",
    "net_revenue": MONEY,
    "gross_profit": MONEY,
}

SALES = Table(
    "fact_sales",
    {**SALE_COLUMNS, "loaded_at": "timestamp_ntz"},
    optional=("loaded_at",),
    export_name="fato_vendas",
)
INVENTORY = Table(
    "fact_inventory",
    {
        "product_id": "bigint",
        "store_id": "bigint",
        "snapshot_date": "date",
        "stock_value": MONEY,
    },
    optional=("store_id", "snapshot_date"),
    export_name="fato_estoque",
    export_headers={"Data": "snapshot_date"},
)
CALENDAR = Table(
    "dim_calendar",
    {"cal_date": "date", "cal_year": "int", "cal_month": "int"},
    optional=("cal_year", "cal_month"),
    export_name="dim_tempo",
    export_headers={"Data": "cal_date", "Ano": "cal_year", "Mes": "cal_month"},
)
PRODUCTS = Table(
    "dim_product",
    {"product_id": "bigint", "product_name": "string", "category": "string"},
    export_name="dim_produto",
)
STORES = Table(
    "dim_store",
    {
        "store_id": "bigint",
        "store_name": "string",
        "region_name": "string",
        "open_date": "date",
    },
    optional=("store_name",),
    export_name="dim_loja",
)
CUSTOMERS = Table(
    "dim_customer",
    {
        "customer_id": "bigint",
        "birth_date": "date",
        "signup_date": "date",
        "status": "string",
    },
    export_name="dim_cliente",
)
SELLERS = Table(
    "dim_seller",
    {
        "seller_id": "bigint",
        "store_id": "bigint",
        "hire_date": "date",
        "monthly_target": MONEY,
    },
    optional=("store_id",),
    export_name="dim_vendedor",
)
HOLIDAYS = Table("dim_holiday", {"holiday_date": "date", "holiday_name": "string"})
CORRECTIONS = Table(
    "sale_corrections",
    {"correction_id": "bigint", "corrected_at": "timestamp_ntz", "is_void": "boolean"}
    | SALE_COLUMNS,
)
FEED = Table(
    "sales_feed",
    {
        "line_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "header_line": "string",
        "csv_line": "string",
    },
)
REQUESTS = Table(
    "report_requests",
    {
        "request_id": "bigint",
        "report_name": "string",
        "start_text": "string",
        "end_text": "string",
        "sale_year": "int",
        "category": "string",
        "row_limit": "int",
    },
)

ENRICHED_SALES = Table(
    "enriched_sales",
    {**SALES.columns, "sale_year": "int", "sale_month": "int", "weekday": "int"}
    | {"margin_pct": "double"},
    optional=SALES.optional,
    partition_by=("sale_year",),
    export_name="fato_vendas",
)
MONTHLY_MART = Table(
    "monthly_sales",
    {
        "sale_year": "int",
        "sale_month": "int",
        "net_revenue": MONEY_TOTAL,
        "gross_profit": MONEY_TOTAL,
        "quantity": "bigint",
        "sale_count": "bigint",
        "average_ticket": "double",
    },
    export_name="vendas_mensais",
)
RFM_MART = Table(
    "rfm_segments",
    {
        "customer_id": "bigint",
        "recency": "int",
        "frequency": "bigint",
        "monetary": MONEY_TOTAL,
        "r_score": "int",
        "f_score": "int",
        "m_score": "int",
        "rfm_code": "string",
        "segment": "string",
    },
    optional=("r_score", "f_score", "m_score", "rfm_code", "segment"),
    export_name="rfm_clientes",
)
ABC_MART = Table(
    "abc_products",
    {
        "product_id": "bigint",
        "net_revenue": MONEY_TOTAL,
        "quantity": "bigint",
        "cumulative_revenue": MONEY_TOTAL,
        "cumulative_pct": "double",
        "abc_class": "string",
    },
    export_name="abc_produtos",
)

REVENUE_FORECAST = Table(
    "revenue_forecast",
    {"ds": "date", "yhat": "double", "yhat_lower": "double", "yhat_upper": "double"},
)
CUSTOMER_CLUSTERS = Table(
    "customer_clusters",
    {
        "customer_id": "bigint",
        "recency": "int",
        "frequency": "bigint",
        "monetary": MONEY_TOTAL,
        "cluster": "int",
    },
)
NAMED_CLUSTERS = Table(
    "named_clusters",
    {name: RFM_MART.columns[name] for name in (*RFM_MART.required, "segment")}
    | {"cluster": "int", "cluster_name": "string"},
)
DAILY_ANOMALIES = Table(
    "daily_anomalies",
    {
        "sale_date": "date",
        "net_revenue": MONEY_TOTAL,
        "quantity": "bigint",
        "sale_count": "bigint",
        "mean_discount_pct": "double",
        "average_ticket": "double",
        "weekday": "int",
        "day_of_month": "int",
        "score": "double",
        "is_anomaly": "boolean",
    },
)


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise SchemaError listing any required columns missing from `columns`."""
    available = set(columns)
    missing = [column for column in required if column not in available]
    if missing:
        raise SchemaError(
            f"table {table_name} lacks required columns: {', '.join(missing)}"
        )


def quoted_col(header: str) -> Column:
    """Return a quoted column reference, so dots and backticks in the name are treated literally."""
    return F.col("`" + header.replace("`", "``") + "`")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Rename, reorder and cast columns to match `table`. Extra columns are appended unchanged."""
    source_types = dict(df.dtypes)
    renames = {
        header: name
        for header, name in table.renames.items()
        if name not in source_types
    }
    source_headers = {renames.get(header, header): header for header in source_types}
    require_columns(source_headers, table.required, table.name)

    def conform_column(name: str) -> Column:
        header = source_headers[name]
        target_type = table.columns.get(name, source_types[header])
        return _cast_column(
            quoted_col(header), source_types[header], target_type
        ).alias(name)

    if df.dtypes == list(table.columns.items()):
        return df
    ordered_columns = [
        name for name in {**table.columns, **source_headers} if name in source_headers
    ]
    return df.select(*map(conform_column, ordered_columns))


def _cast_column(column: Column, source_type: str, target_type: str) -> Column:
    if source_type == target_type:
        return column
    if source_type == "string" and target_type in ("int", "bigint"):
        # Tools that store nullable integer columns as floats export values like "17.0".
        column = F.when(
            column.endswith(".0"), F.left(column, F.length(column) - 2)
        ).otherwise(column)
    return column.cast(target_type)
