"""Column projections that validate their arguments and handle manually entered headers.

Spark silently ignores unknown names in ``drop`` and ``withColumnsRenamed``, and parses a dot in a
name as nested field access. These operators raise on unknown names and quote names with dots.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorlink.functions.text import clean_cell, slugify_name


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the columns is missing. Matching is case-sensitive."""
    columns = df.columns
    missing = [name for name in names if name not in columns]
    if missing:
        raise ValueError(f"Columns {missing} are not among {columns}")


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, raising if any is missing."""
    require_columns(df, names)
    return df.drop(*names)


def drop_by_position(df: DataFrame, position: int) -> DataFrame:
    """Drop the column at the 1-based ``position``, even if its name is duplicated."""
    names = df.columns
    if not 1 <= position <= len(names):
        raise ValueError(f"There is no column {position} among {len(names)} columns")
    renamed = df.toDF(*(f"c{i}" for i in range(1, len(names) + 1)))
    return renamed.drop(f"c{position}").toDF(*names[: position - 1], *names[position:])


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix`` (case-insensitive), in schema order."""
    return [name for name in df.columns if name.lower().startswith(prefix.lower())]


def rename_with(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Apply a function to every column name, raising if it produces duplicate names."""
    names = [rename(name) for name in df.columns]
    collisions = [name for name, count in Counter(names).items() if count > 1]
    if collisions:
        raise ValueError(f"Several columns would be named {collisions}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order and raising if any is missing.

    All renames are applied at once, so names can be swapped.
    """
    require_columns(df, new_names)
    return rename_with(df, lambda name: new_names.get(name, name))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Convert headers such as ``Seção ISIC Rev. 4`` to snake_case names such as ``secao_isic_rev_4``."""
    return rename_with(df, slugify_name)


def move_columns_before(df: DataFrame, names: Sequence[str], before: str) -> DataFrame:
    """Move columns, in the order given, to just before the column ``before``."""
    require_columns(df, [*names, before])
    anchor_index = df.columns.index(before)
    leading_cols = [name for name in df.columns[:anchor_index] if name not in names]
    trailing_cols = [name for name in df.columns[anchor_index:] if name not in names]
    return df.select(*map(quoted, [*leading_cols, *names, *trailing_cols]))


def derive_columns(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add or replace columns in order. Unlike in ``withColumns``, each can reference earlier ones."""
    for name, expression in expressions.items():
        df = df.withColumn(name, expression)
    return df


def map_text_columns(df: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Apply ``transform`` to every string column, leaving other columns unchanged."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: transform(F.col(quoted(name))) for name in string_cols}
    )


def trim_cells(df: DataFrame) -> DataFrame:
    """Trim Unicode whitespace from every string column and convert blank values to null."""
    return map_text_columns(df, clean_cell)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
