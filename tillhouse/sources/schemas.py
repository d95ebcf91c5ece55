"""Input schemas and required column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillhouse.errors import InputError

INPUT_COLUMNS = {
    "txn_lines": {
        "transaction_rk": "bigint",
        "line_no": "int",
        "calendar_dt": "date",
        "transaction_tm": "timestamp_ntz",
        "customer_sk": "bigint",
        "customer_card_sk": "string",
        "retail_outlet_location_sk": "string",
        "item_sk": "bigint",
        "item_qty": "decimal(9,3)",
        "item_weight": "decimal(9,3)",
        "selling_retail_amt": "decimal(12,2)",
        "promo_sales_ind_cd": "string",
        "load_dt": "date",
    },
    "card_map": {"customer_card_sk": "string", "customer_card_id": "string"},
    "ad_calendar": {
        "calendar_dt": "string",
        "region_desc": "string",
        "fiscal_year_no": "date",
        "ad_week_no": "int",
        "ad_week_end_dt": "date",
        "cal_year_no": "int",
        "cal_month_no": "int",
        "cal_qtr_no": "int",
        "day_of_week_nm": "string",
        "fiscal_qtr_no": "int",
        "fiscal_per": "string",
    },
    "product_master": {
        "item_sk": "bigint",
        "item_no": "string",
        "item_uom_cd": "string",
        "region_cd": "string",
        "lvl4_id": "string",
        "lvl3_id": "string",
        "lvl2_id": "string",
        "item_desc": "string",
        "long_desc": "string",
    },
    "price_family": {"item_no": "string", "master_article": "string"},
    "store_versions": {
        "retail_outlet_location_sk": "string",
        "store_physical_location_no": "bigint",
        "national_banner_desc": "string",
        "valid_from_dttm": "timestamp_ntz",
        "region_cd": "string",
        "region_desc": "string",
    },
    "item_costs": {
        "year_wk": "string",
        "item_no": "string",
        "national_banner_desc": "string",
        "net_price": "decimal(10,2)",
        "e2e_margin": "decimal(10,4)",
    },
    "contact_channels": {
        "customer_card_id": "string",
        "channel_cd": "string",
        "opt_in_ind": "string",
        "updated_dttm": "timestamp_ntz",
    },
    "reachable_drops": {"file_name": "string", "line_no": "int", "line_text": "string"},
    "excluded_articles": {"item_no": "string", "region_desc": "string"},
}

LINE_COLUMNS = tuple(INPUT_COLUMNS["txn_lines"])


def get_input_schema(name: str) -> str:
    """Return an input's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in INPUT_COLUMNS[name].items()
    )


def require_columns(df: DataFrame, columns: Iterable[str], dataset_label: str) -> None:
    """Raise ``InputError`` listing any required columns that are missing from ``df``."""
    actual_columns = {column.lower() for column in df.columns}
    if missing := [
        column for column in columns if column.lower() not in actual_columns
    ]:
        raise InputError(
            f"{dataset_label} lacks required columns: {', '.join(missing)}"
        )
