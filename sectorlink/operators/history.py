"""Build SCD Type 2 version history from a change log of upserts and deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorlink.operators.joins import equi_join

SLICE_SECONDS = 3600


def build_version_history(
    events: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    present_col: str,
    time_col: str,
    tiebreak_col: str,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Return one row per interval in which a key exists with unchanged ``value_cols``.

    Events are replayed in order of ``time_col`` (nulls first), then ``tiebreak_col``. The boolean
    ``present_col`` is true for an upsert and false for a delete. The result has the keys, a 1-based
    ``version_no``, the values, ``valid_from`` and ``valid_to``, which is null for current versions.

    To avoid replaying a hot key in a single task, each time slice is replayed independently. The
    slices are then merged using one summary row each.
    """
    slice_keys = [*keys, "_slice"]
    is_present = F.col(present_col)
    state = F.struct(
        is_present,
        *(F.when(is_present, F.col(name)).alias(name) for name in value_cols),
    )
    sliced = events.withColumns(
        {"_state": state, "_slice": F.floor(F.unix_seconds(time_col) / slice_seconds)}
    )
    changes = _replay_slices(sliced, slice_keys, present_col, time_col, tiebreak_col)
    boundaries = _merge_slice_boundaries(
        changes.filter("_first"), keys, present_col, time_col
    )
    return (
        equi_join(changes, boundaries, slice_keys)
        .filter(is_present & (~F.col("_first") | F.col("_first_changes")))
        .select(
            *keys,
            (F.col("_opened_before") + F.col("_opened")).alias("version_no"),
            *value_cols,
            F.col(time_col).alias("valid_from"),
            F.coalesce("_next_change", "_later_change").alias("valid_to"),
        )
    )


def _replay_slices(
    events: DataFrame,
    slice_keys: Sequence[str],
    present_col: str,
    time_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Keep each slice's first event, whose effect is not yet known, and all later state changes."""
    event_window = Window.partitionBy(*slice_keys).orderBy(time_col, tiebreak_col)
    running_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts_version = F.col(present_col) & F.isnotnull("_before")
    return (
        events.withColumn("_before", F.lag("_state").over(event_window))
        .filter(~F.equal_null("_state", "_before"))
        .withColumns(
            {
                "_first": F.isnull("_before"),
                "_next_change": F.lead(time_col).over(event_window),
                "_opened": F.count_if(starts_version).over(running_window),
                "_opened_in_slice": F.count_if(starts_version).over(full_window),
                "_final": F.last("_state").over(full_window),
            }
        )
    )


def _merge_slice_boundaries(
    first_events: DataFrame, keys: Sequence[str], present_col: str, time_col: str
) -> DataFrame:
    """Compute each slice's first-event change flag, version offset and next change after it."""
    asc_window = Window.partitionBy(*keys).orderBy("_slice")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("_slice"))
    later_slices = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    first_is_change = ~F.equal_null("_state", F.lag("_final").over(asc_window))
    n_versions = F.col("_opened_in_slice") + (
        F.col(present_col) & F.col("_first_changes")
    ).cast("long")
    first_change_time = F.when(F.col("_first_changes"), F.col(time_col)).otherwise(
        F.col("_next_change")
    )
    return first_events.withColumn("_first_changes", first_is_change).select(
        *keys,
        "_slice",
        "_first_changes",
        (F.sum(n_versions).over(asc_window) - F.col("_opened_in_slice")).alias(
            "_opened_before"
        ),
        F.min(first_change_time).over(later_slices).alias("_later_change"),
    )
