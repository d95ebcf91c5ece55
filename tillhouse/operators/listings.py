"""Parse manually maintained CSV lists of cards with contactable holders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, trim, when

from tillhouse.functions.csv_fields import is_valid_record, extract_field
from tillhouse.functions.dates import parse_iso_date
from tillhouse.functions.keys import CUSTOMER

LISTING_KEY = ["file_name", "line_no"]
LISTING_FIELDS = ["customer_card_sk", CUSTOMER, "listed_dt", "note"]


def parse_listings(raw_lines: DataFrame) -> DataFrame:
    """Parse each non-header line into a ``status`` and typed fields, which are null unless 'ok'.

    Spark's CSV reader is avoided because it tolerates stray quotes, which would let an incorrect
    card key pass validation.
    """
    text = col("line_text")
    num_fields = len(LISTING_FIELDS)
    fields = {
        name: extract_field(text, num_fields, n)
        for n, name in enumerate(LISTING_FIELDS, 1)
    }
    status = (
        when(text.isNull() | (trim(text) == ""), "blank")
        .when(~is_valid_record(text, num_fields), "malformed")
        .when(isnull("customer_card_sk") | isnull(CUSTOMER), "no_key")
        .when(isnull("listed_dt"), "bad_date")
        .otherwise("ok")
    )
    return (
        raw_lines.filter(col("line_no") != 1)
        .withColumns(fields)
        .withColumn("listed_dt", parse_iso_date(col("listed_dt")))
        .withColumn("status", status)
        .withColumns({name: when(col("status") == "ok", col(name)) for name in fields})
    )
