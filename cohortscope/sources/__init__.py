"""Typed inputs: order history, media spend and the raw order feed."""
from cohortscope.sources.tables import (
    FEED_COLUMNS,
    ORDER_COLUMNS,
    SPEND_COLUMNS,
    read_feed,
    read_orders,
    read_spend,
)

__all__ = [
    "FEED_COLUMNS",
    "ORDER_COLUMNS",
    "SPEND_COLUMNS",
    "read_feed",
    "read_orders",
    "read_spend",
]
