"""The ``workbooks`` Spark data source, which writes .xlsx files and publishes them in one commit.

Register ``WorkbookDataSource``, then write with ``df.write.format("workbooks").mode("overwrite")``.
By default each task writes ``part-<task>.xlsx``, with the column names as the header. Options:

* ``folder_by``: a column to partition the output by, into subdirectories ``<column>=<value>``;
* ``name_by``: a column holding each row's workbook name. The only other column is an array of the
  row's cells, and the first row for each name is the header;
* ``max_rows`` and ``max_bytes`` (of XML): limits at which a sheet rolls over to ``<name>.2.xlsx``;
* ``replaces``: a regular expression matching the names, without suffix, of the existing workbooks
  that this write supersedes, whether or not it rewrites them;
* ``superseded``: the directory that those are moved to, by default ``<path>_superseded``;
* ``partial``: if ``true``, overwrite only the subdirectories that receive rows and leave the rest
  unchanged. Requires a complete earlier write.

With ``folder_by`` or ``name_by``, rows with the same value must be contiguous within their task.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from sectorlink.sources import xlsx
from sectorlink.sources.staging import StagedFile, StagedWrite


class WorkbookDataSource(DataSource):
    """Writes a DataFrame as single-sheet workbooks, replacing those of an earlier write."""

    @classmethod
    def name(cls) -> str:
        """Return the short name to pass to ``format``."""
        return "workbooks"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        """Validate the save mode and options, and return a writer."""
        if not overwrite:
            raise ValueError(
                "Workbooks replace earlier ones, so write them in mode 'overwrite'"
            )
        return _WorkbookWriter(schema.names, self.options)


def write_from_driver(df: DataFrame, options: Mapping[str, str]) -> None:
    """Stage workbooks as the data source does, but commit or abort from the driver process.

    The first use of a Python data source in a session starts four extra processes, which can take
    longer than a small job.
    """
    writer = _WorkbookWriter(df.columns, options)

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if staged_files := writer.write(batches).drafts:
            yield pa.RecordBatch.from_pylist([file._asdict() for file in staged_files])

    try:
        staged_rows = df.mapInArrow(
            stage_partition, "name string, path string, n_rows bigint"
        ).collect()
        writer.commit(
            [_WorkbookCommitMessage([StagedFile(*row) for row in staged_rows])]
        )
    except BaseException:
        writer.abort([])
        raise


@dataclass
class _WorkbookCommitMessage(WriterCommitMessage):
    drafts: list[StagedFile]


class _WorkbookWriter(DataSourceArrowWriter):
    def __init__(self, columns: Sequence[str], options: Mapping[str, str]):
        self._name_by = options.get("name_by")
        self._folder_by = options.get("folder_by")
        self._header = [
            name for name in columns if name not in (self._name_by, self._folder_by)
        ]
        self._max_rows = int(options.get("max_rows", xlsx.MAX_ROWS))
        self._max_bytes = int(options.get("max_bytes", xlsx.MAX_SHEET_BYTES))
        if not 2 <= self._max_rows <= xlsx.MAX_ROWS:
            raise ValueError(
                f"A workbook holds from 2 to {xlsx.MAX_ROWS} rows, with its header"
            )
        part_pattern = (
            f"{re.escape(self._folder_by)}=[^/]*/" if self._folder_by else ""
        ) + r"part-\d+"
        replace_pattern = (
            rf"(?:{options.get('replaces') or part_pattern})(?:\.\d+)?\.xlsx"
        )
        output_dir = options["path"].rstrip("/")
        superseded_dir = options.get("superseded") or f"{output_dir}_superseded"
        is_partial = options.get("partial", "false").lower() == "true"
        self._files = StagedWrite(
            output_dir, replace_pattern, superseded_dir, is_partial
        )

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WorkbookCommitMessage:
        """Stage the workbooks of one task attempt. Spark commits only one attempt per task."""
        staged_files = []
        for stem, group in groupby(
            chain.from_iterable(map(self._records, batches)), itemgetter(0)
        ):
            rows = (record[1] if self._name_by else record[1:] for record in group)
            header = next(rows) if self._name_by else self._header
            for file_no, (content, n_rows) in enumerate(self._fill(header, rows), 1):
                name = f"{stem}.xlsx" if file_no == 1 else f"{stem}.{file_no}.xlsx"
                staged_files.append(self._files.stage(name, content, n_rows))
        return _WorkbookCommitMessage(staged_files)

    def commit(self, messages: Sequence[_WorkbookCommitMessage]) -> None:
        """Publish the staged workbooks after all tasks have finished."""
        self._files.publish([file for message in messages for file in message.drafts])

    def abort(self, messages: Sequence[_WorkbookCommitMessage | None]) -> None:
        """Discard the staged workbooks, leaving previously published files unchanged."""
        self._files.discard()

    def _records(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        part_name = f"part-{TaskContext.get().partitionId():05}"
        if self._name_by:
            stems = _get_column_values(batch[self._name_by])
        elif self._folder_by:
            values = (
                batch[self._folder_by].cast(pa.string()).fill_null("null").to_pylist()
            )
            stem_by_value = {
                v: f"{self._folder_by}={quote(v, safe='')}/{part_name}"
                for v in set(values)
            }
            stems = map(stem_by_value.get, values)
        else:
            stems = [part_name] * len(batch)
        return zip(
            stems,
            *(_get_column_values(batch[name]) for name in self._header),
            strict=True,
        )

    def _fill(
        self, header: Sequence[str], rows: Iterator[Sequence]
    ) -> Iterator[tuple[bytes, int]]:
        limits = self._max_rows, self._max_bytes
        yield xlsx.build_workbook(header, rows, *limits)
        for first_row in rows:
            yield xlsx.build_workbook(header, chain([first_row], rows), *limits)


def _get_column_values(column: pa.Array) -> Sequence:
    """Return a column's values. Strings are converted via NumPy, which is faster and keeps nulls."""
    if pa.types.is_list(column.type) and pa.types.is_string(column.type.value_type):
        return [
            None if strings is None else strings.tolist()
            for strings in column.to_numpy(False)
        ]
    return (
        column.to_numpy(False)
        if pa.types.is_string(column.type)
        else column.to_pylist()
    )
