"""As-of (point-in-time) join on an ordered position, such as a day or a row number."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlink.operators.columns import union_by_name
from sectorlink.operators.joins import equi_join


def as_of_join(
    records: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    slice_width: int,
) -> DataFrame:
    """Join each record to the maximum ``value_col`` of its key's facts at strictly earlier positions.

    Both sides must have the ``keys`` and an integer ``position_col``. ``value_col`` is usually a
    struct whose leading fields rank the facts. It is null for records with no earlier fact or with
    a null key.

    No window function runs over the records. Facts are converted to validity intervals and bucketed
    into slices of ``slice_width`` positions. Each record is compared only with the intervals of its
    own key and slice, at most ``slice_width`` of them. The only window partitioned by key alone has
    one row per slice.
    """

    def get_slice_start(pos: Column) -> Column:
        return (pos - F.pmod(pos, F.lit(slice_width))).alias("_slice")

    valid_from = F.col(position_col) + 1
    valid_facts = facts.dropna(subset=list(keys))
    sliced_facts = valid_facts.select(
        *keys, get_slice_start(valid_from), valid_from.alias("_from"), value_col
    )
    sliced_records = records.select("*", get_slice_start(F.col(position_col)))
    slice_keys = [*keys, "_slice"]
    max_value = F.max(value_col).alias(value_col)

    slices = (
        union_by_name([sliced_facts.drop("_from"), sliced_records.select(*slice_keys)])
        .groupBy(*slice_keys)
        .agg(max_value)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = slices.withColumns(
        {"_from": F.col("_slice"), value_col: F.max(value_col).over(preceding_window)}
    )

    slice_window = Window.partitionBy(*slice_keys).orderBy("_from")
    intervals = (
        union_by_name([sliced_facts, carried_forward.filter(F.isnotnull(value_col))])
        .groupBy(*slice_keys, "_from")
        .agg(max_value)
        .withColumns(
            {
                value_col: F.max(value_col).over(slice_window),
                "_to": F.lead("_from").over(slice_window),
            }
        )
    )
    position = F.col(position_col)
    in_interval = (position >= F.col("_from")) & (
        F.isnull("_to") | (position < F.col("_to"))
    )
    joined = equi_join(
        sliced_records, intervals, slice_keys, "left", condition=in_interval
    )
    return joined.drop("_slice", "_from", "_to")
