"""Column expressions shared by the jobs; all are native Spark expressions."""

from reelstats.functions.columns import (
    decade_label,
    display_cut,
    first_token,
    is_missing,
    normalize_year,
    positive_count,
    round_half_up,
    split_tokens,
    strip_space,
    utc_date,
)
