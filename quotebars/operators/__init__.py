"""DataFrame operators: filters, aggregates, joins, deduplication, checks.

Every operator takes and returns DataFrames and is built from Spark's
built-in operators, so Catalyst plans, prunes and pushes down through it.
"""

from quotebars.operators.aggregates import (
    chunk_bounds,
    chunk_coverage,
    chunk_grid,
    count_new_rows,
    duplicate_keys,
    fallback_minute_stats,
    minute_spread,
    tick_minute_stats,
)
from quotebars.operators.approx import approx_distinct, approx_quantiles, bernoulli_sample, heavy_keys, top_n_per_key
from quotebars.operators.dedupe import dedupe_keys, keep_last
from quotebars.operators.filters import (
    filter_epoch_ms_range,
    filter_months,
    filter_time_range,
    sort_by_time,
    to_spread_bars,
    union_batches,
)
from quotebars.operators.joins import (
    JoinCardinalityError,
    active_symbols,
    assert_unique,
    choose_tick_feed,
    join_one_to_one,
    join_tick_stats,
    new_rows,
    skipped_symbols,
    with_contract,
)
from quotebars.operators.quality import (
    bar_quarantine,
    bar_rejection,
    late_records,
    null_profile,
    quote_sides,
    series_gaps,
    split_ticks,
    tick_rejection,
)

__all__ = [
    "JoinCardinalityError",
    "active_symbols",
    "approx_distinct",
    "approx_quantiles",
    "assert_unique",
    "bar_quarantine",
    "bar_rejection",
    "bernoulli_sample",
    "choose_tick_feed",
    "chunk_bounds",
    "chunk_coverage",
    "chunk_grid",
    "count_new_rows",
    "dedupe_keys",
    "duplicate_keys",
    "fallback_minute_stats",
    "filter_epoch_ms_range",
    "filter_months",
    "filter_time_range",
    "heavy_keys",
    "join_one_to_one",
    "join_tick_stats",
    "keep_last",
    "late_records",
    "minute_spread",
    "new_rows",
    "null_profile",
    "quote_sides",
    "series_gaps",
    "skipped_symbols",
    "sort_by_time",
    "split_ticks",
    "tick_minute_stats",
    "tick_rejection",
    "to_spread_bars",
    "top_n_per_key",
    "union_batches",
    "with_contract",
]
