"""quotebars: spread bars from one-minute price bars and bid/ask ticks, on Spark.

The package turns raw market-data feeds (public one-minute bars, primary and
backup bid/ask ticks, broker-terminal bars and ticks) into *spread bars*: one
row per symbol and bar minute with prices, a tick volume and a contract-scaled
spread.  Everything is expressed as DataFrame plans so that Catalyst prunes
columns, pushes filters into the Parquet scans and shuffles on
``(symbol, minute)`` rather than on a single, possibly hot, symbol.

Layout:

* :mod:`quotebars.functions` - ``Column`` expressions (time parsing, spread rules).
* :mod:`quotebars.sources`   - declared-schema readers for every feed.
* :mod:`quotebars.operators` - filters, aggregates, joins, deduplication, checks.
* :mod:`quotebars.sinks`     - Parquet stores: insert-only loads, snapshots, exports.
* :mod:`quotebars.plans`     - end-to-end jobs and reports over a folder of tables.
* :mod:`quotebars.streaming` - the same jobs as Structured Streaming queries.
"""

from quotebars.config import TimeRange, utc_session, work_dir

__all__ = ["TimeRange", "utc_session", "work_dir"]
