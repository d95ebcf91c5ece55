"""Builders for small test inputs. All cards, customers, stores and products are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tillhouse.config import REGIONS
from tillhouse.sources.schemas import INPUT_COLUMNS, get_input_schema

PRIOR_DAY = date(2021, 7, 29)

_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
}
_NON_NULLABLE_COLUMNS = {"transaction_rk", "line_no", "load_dt", "file_name"}


def days_ago(days):
    """Return the date ``days`` days before the default run's prior day."""
    return PRIOR_DAY - timedelta(days=days)


def make_line(receipt=1, day=PRIOR_DAY, amount="1.00", card="ann", item=1, **overrides):
    """Build a receipt line whose defaults pass every core table rule."""
    return {
        "transaction_rk": receipt,
        "line_no": 1,
        "calendar_dt": day,
        "transaction_tm": day and f"{day} 12:00",
        "customer_sk": 100,
        "customer_card_sk": card,
        "retail_outlet_location_sk": "7",
        "item_sk": item,
        "item_qty": 1,
        "selling_retail_amt": amount,
        "promo_sales_ind_cd": "N",
        "load_dt": day or PRIOR_DAY,
        **overrides,
    }


def make_card(card_key, customer_id):
    return {"customer_card_sk": card_key, "customer_card_id": customer_id}


def make_product(item, article="apples", levels=("S1", "C1", "D1"), **overrides):
    hierarchy = dict(zip(("lvl4_id", "lvl3_id", "lvl2_id"), levels, strict=True))
    return {
        "item_sk": item,
        "item_no": article,
        "region_cd": "R1",
        **hierarchy,
        **overrides,
    }


def store(
    outlet="7",
    number=70,
    banner="Fresh",
    since="2010-01-01",
    region="Atlantic",
    region_code="R1",
):
    values = (outlet, number, banner, since, region_code, region)
    return dict(zip(INPUT_COLUMNS["store_versions"], values, strict=True))


def make_item_cost(
    week="202214", article="apples", banner="Fresh", price="2.00", margin="0.5000"
):
    values = (week, article, banner, price, margin)
    return dict(zip(INPUT_COLUMNS["item_costs"], values, strict=True))


def make_calendar_day(day, region="Atlantic", **overrides):
    """Build a valid calendar feed row, with optional column overrides."""
    candidates = (
        date(day.year - years_back, 4, 29) + timedelta(n)
        for years_back in (0, 1)
        for n in range(7)
    )
    year_start = max(
        candidate
        for candidate in candidates
        if candidate.weekday() == 3 and candidate <= day
    )
    fiscal_year = year_start.year + 1
    days_elapsed = (day - year_start).days
    return {
        "calendar_dt": f"D{day}",
        "region_desc": region,
        "fiscal_year_no": date(fiscal_year, 1, 1),
        "ad_week_no": days_elapsed // 7 + 1,
        "cal_year_no": day.year,
        "fiscal_qtr_no": min(days_elapsed // 91 + 1, 4),
        "fiscal_per": f"{fiscal_year}P{min(days_elapsed // 28 + 1, 13):02}",
        **overrides,
    }


DEFAULT_INPUTS = {
    "txn_lines": [make_line()],
    "card_map": [
        make_card("Cann", "Ann"),
        make_card("Cbob", "Bob"),
        make_card("Ccy", "Cy"),
    ],
    "ad_calendar": [
        make_calendar_day(days_ago(n), region)
        for region in REGIONS
        for n in range(-120, 900)
    ],
    "product_master": [make_product(1)],
    "store_versions": [store()],
    "item_costs": [make_item_cost()],
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table with an input's schema. Dates, timestamps and decimals may be strings."""
    columns = {}
    for column, sql_type in INPUT_COLUMNS[table_name].items():
        arrow_type, parse = _TYPES.get(sql_type) or (_decimal_type(sql_type), Decimal)
        values = (row.get(column) for row in rows)
        columns[column] = pa.array(
            [v if v is None else parse(str(v)) for v in values], arrow_type
        )
    return pa.table(columns)


def frame(table_name, rows=None):
    """Build a DataFrame for an input table, using its default rows if ``rows`` is None."""
    table = make_arrow_table(
        table_name, DEFAULT_INPUTS.get(table_name, []) if rows is None else rows
    )
    return SparkSession.active().createDataFrame(table, get_input_schema(table_name))


def make_member_lines_df(rows):
    """Build a DataFrame of receipt lines, using each card key as the customer ID."""
    return frame("txn_lines", rows).selectExpr(
        "*", "customer_card_sk AS customer_card_id"
    )


def write_inputs(folder, **tables):
    folder.mkdir(exist_ok=True)
    for table_name in INPUT_COLUMNS:
        rows = tables.get(table_name, DEFAULT_INPUTS.get(table_name, []))
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def write_dirty_inputs(source_dir, folder):
    """Copy the sample tables, randomly nulling 2% of values and duplicating 5% of rows."""
    rng = np.random.default_rng(7)
    for table_name in INPUT_COLUMNS:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        non_nullable_columns = set(_NON_NULLABLE_COLUMNS)
        if table_name == "product_master":
            # An item's rows are always exact duplicates, so deduplicate before injecting nulls.
            table = table.take(np.unique(table["item_sk"], return_index=True)[1])
            non_nullable_columns.add("item_sk")
        for column_index, column in enumerate(table.column_names):
            if column not in non_nullable_columns:
                masked_indices = pa.array(
                    np.arange(len(table)), mask=rng.random(len(table)) < 0.02
                )
                table = table.set_column(
                    column_index, column, table[column].take(masked_indices)
                )
        if table_name != "reachable_drops":
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.05)]
            )
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def _decimal_type(sql_type):
    precision, scale = sql_type.removeprefix("decimal(").removesuffix(")").split(",")
    return pa.decimal128(int(precision), int(scale))
