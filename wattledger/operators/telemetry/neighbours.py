"""Select the samples needed to process given months without scanning the whole archive.

A reading is carried forward until the tag's next sample, however distant, so a period needs each
tag's nearest sample on either side. An exponential search moves outward from the period, using a
time range predicate at each step to allow data skipping. A tag is removed from the search once
found, and the search ends when no remaining tag has a sample further out. The remaining tags are
also pushed down as a filter, so files and row groups without them are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import chain, count

from pyspark.sql import DataFrame

from wattledger.functions.dates import (
    DAY_MICROS,
    MICROS_PER_SECOND,
    Month,
    in_months,
    merge_month_ranges,
)
from wattledger.functions.sql import literal
from wattledger.operators.keyed import KeyFilter, keep_first_per_key
from wattledger.session import checkpoint, checkpoint_with_metrics, run_in_parallel

_SAMPLE_COLUMNS = ("tag", "ts", "sample_id", "reading")
# Above this limit, tags are filtered with a join only, which does not allow data skipping.
_MAX_IN_LIST_TAGS = 20_000
# If the whole archive is within this many days of the months, a full scan is cheaper than a search.
_MARGIN_DAYS = 7


def select_samples_for_months(
    samples: DataFrame,
    months: Sequence[Month],
    tags: DataFrame | None = None,
    max_gap: int | None = None,
) -> DataFrame:
    """Return the samples in `months`, plus the boundary samples that affect readings in them.

    The result may include extra samples. If `tags` is given, boundary samples are only guaranteed
    for those tags. If `max_gap` is given, no reading is carried across a gap of more than that many
    seconds, so a padded time range filter replaces the search.
    """
    samples = samples.select(*_SAMPLE_COLUMNS)
    periods = merge_month_ranges(months)
    distant_samples = samples
    if max_gap is not None:
        padding = timedelta(seconds=max_gap)
        range_filters = (
            f"ts BETWEEN {literal(lo - padding)} AND {literal(hi + padding)}"
            for lo, hi in periods
        )
        return samples.filter(" OR ".join(range_filters))
    for start, end in periods:
        sides = _BoundarySide(samples, end, 1), _BoundarySide(samples, start, -1)
        distant_samples = distant_samples.filter(
            " OR ".join(side.beyond(_MARGIN_DAYS) for side in sides)
        )
    if distant_samples.isEmpty():
        return samples
    searches = (
        partial(_find_boundary_samples, samples, *period, tags) for period in periods
    )
    boundary_samples = run_in_parallel(samples.sparkSession, *searches)
    return reduce(
        DataFrame.union,
        chain(*boundary_samples),
        samples.filter(in_months("ts", months)),
    )


def _find_boundary_samples(
    samples: DataFrame, start: datetime, end: datetime, tags: DataFrame | None
) -> list[DataFrame]:
    """Find each tag's nearest samples before and after the period.

    A tag with no samples in the period only matters if it has samples on both sides, so the longer
    side of the archive is searched only for tags seen in the period or on the shorter side.
    """
    after = _BoundarySide(samples, end, 1)
    before = _BoundarySide(samples, start, -1)
    shorter_side, longer_side = next(
        sides
        for exponent in count(6)
        for sides in [(after, before), (before, after)]
        if samples.filter(sides[0].beyond(2**exponent)).isEmpty()
    )
    shorter_side_samples = (
        shorter_side.nearest_of_all() if tags is None else shorter_side.nearest(tags)
    )
    period_samples = samples.filter(f"NOT ({after.beyond(0)} OR {before.beyond(0)})")
    seen_tags = (
        period_samples.select("tag")
        .union(shorter_side_samples.select("tag"))
        .distinct()
    )
    return [
        shorter_side_samples,
        longer_side.nearest(
            seen_tags if tags is None else seen_tags.join(tags, "tag", "left_semi")
        ),
    ]


@dataclass(frozen=True)
class _BoundarySide:
    """One side of a period: samples at or after `edge` if `direction` is 1, or before it if -1."""

    samples: DataFrame
    edge: datetime
    direction: int

    def beyond(self, days: int) -> str:
        cutoff_micros = (
            int(self.edge.timestamp()) * MICROS_PER_SECOND
            + self.direction * days * DAY_MICROS
        )
        return f"ts {'>=' if self.direction > 0 else '<'} timestamp_micros({cutoff_micros})"

    def nearest_of_all(self) -> DataFrame:
        return checkpoint(self._first(self.samples.filter(self.beyond(0))))

    def nearest(self, tags: DataFrame) -> DataFrame:
        """Return the sample nearest to the edge for each of `tags` that has one on this side."""
        candidates = self.samples
        results = []
        searched_days = 0
        for radius_days in (2**exponent for exponent in count()):
            range_samples = candidates.filter(
                f"{self.beyond(searched_days)} AND NOT {self.beyond(radius_days)}"
            )
            matches, metrics = checkpoint_with_metrics(
                self._first(range_samples), n="count(*)"
            )
            searched_days = radius_days
            if metrics["n"] or not results:
                results.append(matches)
                remaining_tags = tags.join(matches, "tag", "left_anti")
                tag_filter = KeyFilter(
                    remaining_tags, ["tag"], max_listed=_MAX_IN_LIST_TAGS
                )
                tags = tag_filter.keys
                candidates = tag_filter.among(self.samples)
                if (
                    tag_filter.is_empty
                    or candidates.filter(self.beyond(radius_days)).isEmpty()
                ):
                    return reduce(DataFrame.union, results)

    def _first(self, samples: DataFrame) -> DataFrame:
        sort_order = "ts" if self.direction > 0 else "ts DESC"
        return keep_first_per_key(samples, ["tag"], f"{sort_order}, sample_id DESC")
