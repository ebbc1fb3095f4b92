"""Labelling with ordered rule lists, and classification that records each step's result."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorlink.functions.logic import case_when
from sectorlink.operators.joins import left_join

_RULE_SCHEMA = pa.schema(
    {"rule_list": "string", "rule_no": "int32", "rule_label": "string"}
)


class Rule(NamedTuple):
    """A rule that assigns ``label`` to rows with ``column`` in ``codes``, compared as strings."""

    column: str
    codes: Sequence[str]
    label: str

    def matches(self) -> Column:
        """Return the rule's predicate. A null code evaluates to null, so it never matches."""
        return F.col(self.column).isin(*map(str, self.codes))


class Lookup(NamedTuple):
    """A lookup table, its join keys (``on``) and the ``value`` column that holds the class."""

    table: DataFrame
    on: Mapping[str, str]
    value: str


RuleLists = Mapping[str, Sequence[Rule]]


def first_matching_label(rules: Sequence[Rule], default: str | None = None) -> Column:
    """Return the label of the first matching rule. Precedence is by list order, not code level."""
    return case_when(((rule.matches(), rule.label) for rule in rules), default).cast(
        "string"
    )


def label_by_rules(df: DataFrame, rule_lists: RuleLists) -> DataFrame:
    """Add one label column per rule list, without a shuffle."""
    return df.withColumns(
        {name: first_matching_label(rules) for name, rules in rule_lists.items()}
    )


def annotate_codes(
    df: DataFrame, code: str, codes: Sequence[str], note: str, out: str
) -> DataFrame:
    """Set ``out`` to ``note`` for the listed codes and to ``""`` for others, including nulls."""
    return df.withColumn(
        out, first_matching_label([Rule(code, codes, note)], default="")
    )


def classify_with_fallback(
    df: DataFrame, steps: Mapping[str, Lookup | Sequence[Rule]], out: str
) -> DataFrame:
    """Apply lookups and rule lists in order, and store the first non-null result in ``out``.

    Each step's result is kept for auditing in a column named after the step. Lookups use null-safe
    joins and produce one row per match.
    """
    for name, step in steps.items():
        if isinstance(step, Lookup):
            lookup = step.table.select(*step.on.values(), F.col(step.value).alias(name))
            df = left_join(df, lookup, step.on)
        else:
            df = df.withColumn(name, first_matching_label(step))
    return df.withColumn(out, F.coalesce(*steps))


def count_rule_usage(df: DataFrame, rule_lists: RuleLists) -> DataFrame:
    """Count the rows each rule matches and those it matches first. Unused rules are included."""
    rule_cols = sorted({rule.column for rules in rule_lists.values() for rule in rules})
    match_arrays = [
        F.array(*(rule.matches() for rule in rules)) for rules in rule_lists.values()
    ]
    matches_by_list = F.map_from_arrays(F.lit(list(rule_lists)), F.array(*match_arrays))
    is_first_match = F.array_position("outcomes", True) == F.col("rule_no")
    usage = (
        df.groupBy(*rule_cols)
        .count()
        .select("count", F.explode(matches_by_list).alias("rule_list", "outcomes"))
        .select("*", F.posexplode("outcomes").alias("index", "matched"))
        .filter("matched")
        .withColumn("rule_no", F.col("index") + 1)
        .groupBy("rule_list", "rule_no")
        .agg(
            F.sum("count").alias("n_matched"),
            F.sum(F.when(is_first_match, F.col("count"))).alias("n_won"),
        )
    )
    rule_rows = [
        (name, rule_no, rule.label)
        for name, rules in rule_lists.items()
        for rule_no, rule in enumerate(rules, 1)
    ]
    rule_table = pa.table(list(zip(*rule_rows, strict=True)), schema=_RULE_SCHEMA)
    all_rules = df.sparkSession.createDataFrame(rule_table)
    return all_rules.join(usage, ["rule_list", "rule_no"], "left").fillna(0)
