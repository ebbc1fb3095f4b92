"""Stored tables with atomic batch commits, so that a failed job never exposes partial output.

Every write goes to a new numbered directory and becomes visible only once its commit marker exists.
Nothing is overwritten or deleted: a DataFrame read before a write stays valid after it, and a job
can read the table it is updating. Each table supports one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from sectorlink.filesystem import SharedPath
from sectorlink.functions.logic import all_of
from sectorlink.operators.columns import quoted, union_by_name
from sectorlink.operators.joins import equi_join, left_join

# A bucket of a keyed table is compacted when it spans more batches than this.
COMPACT_AFTER = 32

# The maximum bucket count of a new keyed table, and how many consecutive keys share a bucket.
NUM_BUCKETS_CONF = "spark.sectorlink.store.buckets"
DEFAULT_NUM_BUCKETS = 1024
DEFAULT_KEY_RANGE_SIZE = 8

# The key range size (``span``) to use when the key is a row-level ID.
ROW_RANGE_SIZE = 1 << 20

_BATCH_COL = "stored_batch"
_BUCKET_COL = "stored_bucket"
_TOMBSTONE_COL = "stored_as_cleared"
_PART_COL = "stored_part"
_COMMIT_MARKER = "_COMMITTED"
_LABEL_PATTERN = r"[A-Za-z0-9_-]*"
_BATCH_DIR_PATTERN = re.compile(
    rf"{_BATCH_COL}=(\d+)-(full|change)-[0-9a-f]+-?({_LABEL_PATTERN})"
)


class Batch(NamedTuple):
    """One committed write. A full batch supersedes all earlier ones."""

    number: int
    full: bool
    label: str
    folder: str


class BatchDirectories:
    """Manages the numbered batch directories under a path, regardless of file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def _newest_first(self) -> Iterator[Batch]:
        for name in reversed(SharedPath(self.spark, self.path).names()):
            match = _BATCH_DIR_PATTERN.fullmatch(name)
            if (
                match
                and SharedPath(
                    self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"
                ).exists()
            ):
                yield Batch(
                    int(match[1]), match[2] == "full", match[3], f"{self.path}/{name}"
                )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return next(self._newest_first(), None) is not None

    def last_label(self) -> str | None:
        """Return the label of the latest batch, which tells a restarted job where to resume."""
        return next((batch.label for batch in self._newest_first()), None)

    def current_folders(self) -> list[str]:
        """List the directories of the latest full batch and all later batches, newest first."""
        folders = []
        for batch in self._newest_first():
            folders.append(batch.folder)
            if batch.full:
                break
        if not folders:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return folders

    def superseded_folders(self) -> list[str]:
        """List committed directories that new readers ignore and a retention policy can expire."""
        current = self.current_folders()
        return [
            batch.folder
            for batch in self._newest_first()
            if batch.folder not in current
        ]

    @contextmanager
    def new_batch(
        self, full: bool = True, label: str = "", metadata: dict | None = None
    ) -> Iterator[str]:
        """Yield a new batch directory, and commit it with ``metadata`` unless the block raises."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-', not {label!r}"
            )
        batch_number = next((batch.number for batch in self._newest_first()), 0) + 1
        batch_type = "full" if full else "change"
        # The random token avoids collisions with files left behind by a failed attempt.
        name_parts = filter(
            None, [f"{batch_number:010}", batch_type, uuid.uuid4().hex[:8], label]
        )
        folder = f"{self.path}/{_BATCH_COL}={'-'.join(name_parts)}"
        yield folder
        SharedPath(self.spark, f"{folder}/{_COMMIT_MARKER}").create_text(
            json.dumps(metadata)
        )


class StoredTable(BatchDirectories):
    """A Parquet table that is overwritten or appended to in atomic batches.

    The commit marker stores the schema, since an empty batch may have no files, and the bucket
    layout of a ``KeyedTable``. Any stored table can therefore be read from its path alone.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self.partition_by = list(partition_by)

    def replace(self, df: DataFrame, label: str = "") -> Self:
        """Overwrite the table with ``df``."""
        return self._write(df, True, label)

    def append(self, df: DataFrame, label: str = "") -> Self:
        """Append ``df`` to the table."""
        return self._write(df, False, label)

    def replace_in_parts(
        self, build_part: Callable[[int], DataFrame], n_parts: int, label: str
    ) -> Self:
        """Overwrite the table with the DataFrames that ``build_part`` returns for each part index.

        Each part is committed separately, so a retry with the same ``label`` builds only the
        missing parts. No part is visible to readers until all are committed.
        """
        part_names = [
            f"{_PART_COL}={label}-{index}-of-{n_parts}" for index in range(n_parts)
        ]
        parts = [StoredTable(self.spark, f"{self.path}/{name}") for name in part_names]
        for index, part in enumerate(parts):
            if not part.exists():
                part.replace(build_part(index), label)
        with self.new_batch(True, label, {"parts": part_names}):
            return self

    def read(self, **filters: Sequence) -> DataFrame:
        """Read the current snapshot, optionally filtering each named column to the given values.

        A filter on the first key of a keyed table enables bucket pruning.
        """
        metadata = self._note()
        predicate = all_of(
            [F.lit(True), *(F.col(n).isin(list(v)) for n, v in filters.items())]
        )
        if "parts" in metadata:
            parts = (
                StoredTable(self.spark, f"{self.path}/{name}")
                for name in metadata["parts"]
            )
            return union_by_name(part.read(**filters) for part in parts)
        if "buckets" in metadata:
            n_buckets = len(metadata["buckets"])
            key_values = filters.get(metadata["keys"][0])
            buckets = range(n_buckets)
            if key_values is not None and metadata.get("span"):
                buckets = sorted(
                    {value // metadata["span"] % n_buckets for value in key_values}
                )
            return self._read_buckets(metadata, buckets).filter(predicate)
        schema = StructType.fromJson(metadata["schema"])
        df = self._scan(schema, self.current_folders()).filter(predicate)
        return df.select(*map(quoted, schema.names))

    def _note(self) -> dict:
        latest = next(self._newest_first(), None)
        if latest is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return json.loads(
            SharedPath(self.spark, f"{latest.folder}/{_COMMIT_MARKER}").read_text()
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType([*schema]).add(_BATCH_COL, "string"))
        return reader.option("basePath", self.path).parquet(*folders)

    def _read_buckets(
        self,
        metadata: dict,
        buckets: Sequence[int],
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        all_versions: bool = False,
    ) -> DataFrame:
        """Read buckets of a keyed table. Only upserted keys are aggregated to resolve versions."""
        data_schema = StructType.fromJson(metadata["schema"])
        keys = metadata["keys"]
        schema = (
            StructType([*data_schema])
            .add(_TOMBSTONE_COL, "boolean")
            .add(_BUCKET_COL, "integer")
        )

        def scan_batches(batch_slice: slice) -> DataFrame:
            folders = [
                f"{self.path}/{name}/{_BUCKET_COL}={bucket}"
                for bucket in buckets
                for name in metadata["buckets"][bucket][batch_slice]
            ]
            non_empty = [bucket for bucket in buckets if metadata["buckets"][bucket]]
            return key_filter(
                self._scan(schema, folders).filter(F.col(_BUCKET_COL).isin(non_empty))
            )

        df = scan_batches(slice(None)).filter(F.isnull(_TOMBSTONE_COL))
        if not all_versions and any(
            len(metadata["buckets"][bucket]) > 1 for bucket in buckets
        ):
            latest_df = (
                scan_batches(slice(1, None))
                .groupBy(*keys)
                .agg(F.max(_BATCH_COL).alias("_newest"))
            )
            is_current = F.coalesce("_newest", _BATCH_COL) == F.col(_BATCH_COL)
            df = left_join(df, latest_df, keys).filter(is_current)
        return df.select(*map(quoted, data_schema.names))

    def _write(self, df: DataFrame, full: bool, label: str) -> Self:
        if not full and self.exists() and self._note().keys() != {"schema"}:
            raise ValueError(
                f"{self.path} is stored in buckets or parts, and takes no plain rows"
            )
        with self.new_batch(full, label, {"schema": df.schema.jsonValue()}) as folder:
            df.write.partitionBy(*self.partition_by).parquet(folder)
        return self


class KeyedTable(StoredTable):
    """A stored table in which a later batch supersedes all earlier rows with the same key.

    A key may have one row (an establishment) or many (the sheet of an edition). Rows are bucketed
    by the first key column, which should be the column that batches cluster on, such as an edition
    or a year. Integer keys are range-bucketed, ``span`` consecutive values at a time, so a table
    gains buckets as it gains keys; other types are hashed. Files are sorted by key. An upsert
    writes only its input rows, and a merge reads and compacts only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        span: int = DEFAULT_KEY_RANGE_SIZE,
    ):
        super().__init__(spark, path)
        self.keys, self.span = list(keys), span

    def read_matching(
        self, lookup_df: DataFrame, all_versions: bool = False
    ) -> DataFrame:
        """Read the rows that match a row of ``lookup_df``, which must include the first key column.

        The scan is pruned to the buckets of ``lookup_df`` and the min/max range of its integer
        columns. With ``all_versions``, superseded rows may be returned too, which avoids a join.
        """
        metadata = self._note()
        int_cols = [
            F.col(f.name)
            for f in lookup_df.schema
            if isinstance(f.dataType, IntegralType)
        ]
        ranges = [
            F.struct(F.min(key), F.max(key), F.bool_or(key.isNull()))
            for key in int_cols
        ]
        buckets, *ranges = lookup_df.select(
            F.collect_set(_compute_bucket_id(metadata)), *ranges
        ).first()
        range_filters = [
            (
                key.between(low, high) | key.isNull()
                if has_null
                else key.between(low, high)
            )
            for key, (low, high, has_null) in zip(int_cols, ranges, strict=True)
        ]

        def filter_matching(df: DataFrame) -> DataFrame:
            in_range_df = df.filter(all_of([F.lit(True), *range_filters]))
            return equi_join(
                in_range_df, lookup_df.distinct(), lookup_df.columns, "semi"
            )

        return self._read_buckets(
            metadata, sorted(buckets), filter_matching, all_versions
        )

    def upsert(
        self, df: DataFrame, cleared: DataFrame | None = None, label: str = ""
    ) -> Self:
        """Replace the rows of every key in ``df``, and delete any other keys in ``cleared``."""
        if not self.exists():
            return self.replace(df, label)
        metadata = self._commit(df, cleared, self._note(), label)
        bucket_batches = metadata["buckets"]
        to_compact = [
            bucket
            for bucket, names in enumerate(bucket_batches)
            if len(names) > COMPACT_AFTER
        ]
        if to_compact:
            retained = [
                [] if bucket in to_compact else names
                for bucket, names in enumerate(bucket_batches)
            ]
            self._commit(
                self._read_buckets(metadata, to_compact),
                None,
                metadata | {"buckets": retained},
                label,
            )
        return self

    def append(self, df: DataFrame, label: str = "") -> Self:
        """Upsert ``df``, superseding any stored rows with the same keys."""
        return self.upsert(df, label=label)

    def replace(self, df: DataFrame, label: str = "") -> Self:
        """Overwrite the table with ``df``, with the bucket count capped by ``NUM_BUCKETS_CONF``."""
        n_buckets = int(self.spark.conf.get(NUM_BUCKETS_CONF, str(DEFAULT_NUM_BUCKETS)))
        is_integer_key = isinstance(df.schema[self.keys[0]].dataType, IntegralType)
        layout = {"keys": self.keys, "span": self.span if is_integer_key else None}
        self._commit(
            df, None, layout | {"buckets": [[] for _ in range(n_buckets)]}, label
        )
        return self

    def current_folders(self) -> list[str]:
        """List the latest batch directory and those still referenced by a bucket, newest first."""
        latest, *earlier = super().current_folders()
        referenced = {
            f"{self.path}/{name}" for names in self._note()["buckets"] for name in names
        }
        return [latest, *(folder for folder in earlier if folder in referenced)]

    def _commit(
        self, df: DataFrame, cleared: DataFrame | None, layout: dict, label: str
    ) -> dict:
        """Write a batch on top of those listed in ``layout``, and return its commit metadata."""
        changes_df = df.withColumn(_TOMBSTONE_COL, F.lit(None).cast("boolean"))
        if cleared is not None:
            changes_df = union_by_name(
                [
                    changes_df,
                    cleared.select(*self.keys, F.lit(True).alias(_TOMBSTONE_COL)),
                ]
            )
        changes_df = changes_df.withColumn(
            _BUCKET_COL, _compute_bucket_id(layout)
        ).hint("rebalance", _BUCKET_COL)
        sorted_df = changes_df.sortWithinPartitions(_BUCKET_COL, *self.keys)
        metadata = layout | {"schema": df.schema.jsonValue()}
        with self.new_batch(not any(metadata["buckets"]), label, metadata) as folder:
            sorted_df.write.partitionBy(_BUCKET_COL).parquet(folder)
            written_dirs = set(SharedPath(self.spark, folder).names())
            for bucket, batch_names in enumerate(metadata["buckets"]):
                if f"{_BUCKET_COL}={bucket}" in written_dirs:
                    batch_names.append(folder.rpartition("/")[2])
        return metadata


def _compute_bucket_id(layout: dict) -> Column:
    key = F.col(layout["keys"][0])
    n_buckets = len(layout["buckets"])
    if span := layout.get("span"):
        return F.coalesce(F.floor(F.pmod(key, span * n_buckets) / span), F.lit(0)).cast(
            "int"
        )
    return F.pmod(F.hash(key.cast("string")), F.lit(n_buckets))
