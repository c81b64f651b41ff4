"""Time range filters that limit reads to the stored rows relevant to a micro-batch."""

from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wiredesk.functions.times import (
    timestamp_ntz_literal,
    interval_literal,
    time_bucket,
)

# Ranges are merged across their smallest gaps to fit this limit. The only cost is reading more rows.
_MAX_SPANS = 32


def build_time_range_filter(
    batch_df: DataFrame, start_col: str, end_col: str, margin: timedelta
) -> Column:
    """Build a filter for rows whose time range is within `margin` of a range in `batch_df`.

    It compares plain columns with literals, so predicate pushdown skips out-of-range Parquet pages.
    """
    by_hour = batch_df.groupBy(time_bucket(col(start_col), timedelta(hours=1)))
    ranges = sorted(
        row[1:] for row in by_hour.agg(F.min(start_col), F.max(end_col)).collect()
    )
    gaps = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
    split_indices = sorted(
        (i for i in gaps if gaps[i] > 2 * margin), key=gaps.get, reverse=True
    )
    boundaries = sorted({0, *split_indices[: _MAX_SPANS - 1], len(ranges)})

    def build_overlap_filter(start_idx: int, stop_idx: int) -> Column:
        start_time = ranges[start_idx][0]
        end_time = max(end for _, end in ranges[start_idx:stop_idx])
        within_upper_bound = col(start_col) <= timestamp_ntz_literal(
            end_time
        ) + interval_literal(margin)
        return within_upper_bound & (
            col(end_col) >= timestamp_ntz_literal(start_time) - interval_literal(margin)
        )

    return reduce(
        or_,
        (build_overlap_filter(*bounds) for bounds in pairwise(boundaries)),
        lit(False),
    )
