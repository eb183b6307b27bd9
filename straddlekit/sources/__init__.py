"""Readers for the raw research tables and writers for results."""

from straddlekit.sources.tables import (
    QUOTE_SCHEMA,
    CLEAN_QUOTE_SCHEMA,
    STOCK_SCHEMA,
    read_table,
    read_option_quotes,
    read_stock_prices,
    read_index_daily,
    read_vol_index_daily,
    read_alt_index_daily,
    read_factor_monthly,
)

__all__ = [
    "QUOTE_SCHEMA",
    "CLEAN_QUOTE_SCHEMA",
    "STOCK_SCHEMA",
    "read_table",
    "read_option_quotes",
    "read_stock_prices",
    "read_index_daily",
    "read_vol_index_daily",
    "read_alt_index_daily",
    "read_factor_monthly",
]
