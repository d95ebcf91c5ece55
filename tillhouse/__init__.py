"""A loyalty data warehouse for grocery transactions, built on Spark."""

from tillhouse.config import RunConfig
from tillhouse.sources.warehouse import Warehouse

__all__ = ["RunConfig", "Warehouse"]
