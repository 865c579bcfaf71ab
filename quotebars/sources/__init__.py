"""Readers for every feed: declared schemas, normalised names, UTC instants."""

from quotebars.sources.feeds import (
    FeedTables,
    from_rows,
    normalize_bars,
    normalize_terminal_bars,
    normalize_terminal_ticks,
    normalize_backup_ticks,
    normalize_ticks,
    read_backup_ticks,
    read_dataset,
    read_feed,
    read_public_bars,
    read_public_ticks,
    read_spread_store,
    read_terminal_bars,
    read_terminal_ticks,
    read_text_feed,
    readable_backup_ticks,
    split_backup_ticks,
)
from quotebars.sources.instruments import listed_instruments, validate_instruments

__all__ = [
    "FeedTables",
    "from_rows",
    "listed_instruments",
    "normalize_backup_ticks",
    "normalize_bars",
    "normalize_terminal_bars",
    "normalize_terminal_ticks",
    "normalize_ticks",
    "read_backup_ticks",
    "read_dataset",
    "read_feed",
    "read_public_bars",
    "read_public_ticks",
    "read_spread_store",
    "read_terminal_bars",
    "read_terminal_ticks",
    "read_text_feed",
    "readable_backup_ticks",
    "split_backup_ticks",
    "validate_instruments",
]
