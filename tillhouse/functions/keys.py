"""Key columns and normalization rules for customers, cards, outlets and regions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, sha2, substr

CUSTOMER = "customer_card_id"
RECEIPT = "transaction_rk"
STORE = "store_physical_location_no"
OUTLET = "retail_outlet_location_sk"
BANNER = "national_banner_desc"

# Sentinel keys that the point-of-sale (POS) system records for unidentified customers.
ANONYMOUS_CUSTOMERS = (1, -1)


def is_member() -> Column:
    """Check whether a line belongs to an identified customer; never returns null."""
    customer = col("customer_sk")
    return customer.isNotNull() & ~customer.isin(*ANONYMOUS_CUSTOMERS)


def card_key() -> Column:
    """Strip the one-character prefix from the card map key to match the POS card key."""
    return substr("customer_card_sk", lit(2))


def outlet_number() -> Column:
    """Cast the outlet key to a 32-bit integer so that ' 007' matches '7'; null if invalid."""
    return col(OUTLET).try_cast("int")


def region_name() -> Column:
    """Lowercase the region to match the config, since casing varies in the feeds."""
    return lower("region_desc")


def is_holdout(column: str) -> Column:
    """Flag a deterministic 25% of IDs by hash, independent of other rows; false for null."""
    return coalesce(sha2(column, 256) < "4", lit(False))
