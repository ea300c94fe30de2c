"""DataFrame transforms: each takes DataFrames (and column names) and returns a DataFrame."""

from .arrays import element_frequency
from .components import connected_components
from .counts import counts_with_condition, filter_rows, record_count, table_row_counts
from .indexing import with_row_index
from .parallelism import at_least_default_parallelism
from .periods import previous_period
from .ranking import nth_by_key, nth_highest, top_dense, top_k_with_ties
from .reshape import affix_columns, column_values, number_within, pivot_positions, reverse_token_columns
from .rolling import rolling_mean
from .sketches import approx_distinct, approx_quantiles, frequent_values
from .spelling import closest_spellings
from .totals import totals

__all__ = [
    "affix_columns",
    "approx_distinct",
    "approx_quantiles",
    "at_least_default_parallelism",
    "closest_spellings",
    "column_values",
    "connected_components",
    "counts_with_condition",
    "filter_rows",
    "frequent_values",
    "nth_by_key",
    "nth_highest",
    "number_within",
    "pivot_positions",
    "previous_period",
    "record_count",
    "reverse_token_columns",
    "rolling_mean",
    "table_row_counts",
    "top_dense",
    "top_k_with_ties",
    "totals",
    "with_row_index",
]
