"""Shared job utilities: access to input and derived tables, and output path handling."""

from collections.abc import Collection, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sectorlink.filesystem import SharedPath
from sectorlink.plans import crosswalk, intensity, register, release
from sectorlink.plans.sheets import CODE_KEYS, clean_stored_sheet
from sectorlink.sources.files import read_file_versions
from sectorlink.sources.store import StoredTable
from sectorlink.sources.tables import SCHEMAS, read_table, get_table_path
from sectorlink.workspace import materialize, create_working_dir


class Dataset:
    """The input tables in a directory and their derived DataFrames, built lazily on first access.

    If ``editions`` is set, every scan and all derived DataFrames are filtered to those editions.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        editions: Collection[int] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.editions = editions
        self._sheets: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read an input table from plain Parquet or a ``StoredTable`` (see ``land_uploads``)."""
        stored_table = StoredTable(self.spark, f"{self.data_dir}/{name}")
        filters = {} if self.editions is None else {"edition_id": list(self.editions)}
        if stored_table.exists():
            return stored_table.read(**filters).select(
                *StructType.fromDDL(SCHEMAS[name]).names
            )
        df = read_table(self.spark, self.data_dir, name)
        return (
            df.filter(F.col("edition_id").isin(filters["edition_id"]))
            if filters
            else df
        )

    def fingerprint(self, table_names: Iterable[str]) -> str:
        """Hash the file names, modification times and sizes of the given tables."""
        paths = []
        for name in table_names:
            stored_table = StoredTable(self.spark, f"{self.data_dir}/{name}")
            paths.append(
                stored_table.path
                if stored_table.exists()
                else get_table_path(self.data_dir, name)
            )
        files_df = read_file_versions(self.spark, *paths)
        return (
            files_df.select(F.hex(F.bit_xor(F.xxhash64(*files_df.columns)))).first()[0]
            or "empty"
        )

    def sheet(self, kind: str) -> DataFrame:
        """Return the cleaned sheets of the given kind across editions."""
        if kind not in self._sheets:
            self._sheets[kind] = clean_stored_sheet(self.table(f"raw_{kind}"), kind)
        return self._sheets[kind]

    @cached_property
    def evidence(self) -> DataFrame:
        """Manufacturing groups with the candidate class from each rule."""
        return release.build_evidence(self.sheet)

    @cached_property
    def unnamed_evidence(self) -> DataFrame:
        """Rule evidence without sector aliases, for jobs that are insensitive to duplicate rows."""
        return release.build_evidence(self.sheet, aliases={})

    @cached_property
    def rated_edges(self) -> DataFrame:
        """Intensity ratings mapped to national codes through the bridge, materialized once."""
        return materialize(
            intensity.rated_edges(self.sheet("classes"), self.sheet("bridge"))
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        """The resolved R&D-intensity class per edition and manufacturing group."""
        return intensity.resolve_group_classes(self.unnamed_evidence)

    def mappings(self, evidence_df: DataFrame | None = None) -> crosswalk.Mappings:
        """Return activity and international code mappings, plus classes if evidence is provided."""
        return crosswalk.build_crosswalk_mappings(
            self.sheet("accounts"), self.sheet("bridge"), evidence_df
        )

    @cached_property
    def register(self) -> DataFrame:
        """The latest filing per establishment and year."""
        return register.get_latest_filings(self.table("filings"))

    @cached_property
    def filed_codes(self) -> DataFrame:
        """The edition and cleaned primary code of every filing, including superseded ones."""
        return register.clean_filings(self.table("filings")).select(*CODE_KEYS)

    @cached_property
    def lines(self) -> DataFrame:
        """The raw customs trade lines."""
        return self.table("trade_lines")

    @cached_property
    def industries(self) -> DataFrame:
        """One international class per edition and product."""
        return intensity.get_product_industries(self.sheet("products"))

    @cached_property
    def product_classes(self) -> DataFrame:
        """One international class and one R&D-intensity class per edition and product."""
        return intensity.classify_products(self.industries, self.sheet("classes"))


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``<output_dir>/<name>``, using a temporary directory if ``output_dir`` is None."""
    return f"{create_working_dir(spark, name) if output_dir is None else output_dir}/{name}"


def resolve_superseded_dir(
    spark: SparkSession, output_dir: str | None, superseded_dir: str | None, name: str
) -> str | None:
    """Return the archive path for replaced files: outside ``output_dir``, by default a sibling."""
    if superseded_dir is None and output_dir is not None:
        superseded_dir = f"{SharedPath(spark, output_dir).uri()}_superseded"
    return superseded_dir and f"{superseded_dir}/{name}"


def publish(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``rows`` to the table ``name``, overwriting any existing data, and read it back."""
    spark = rows.sparkSession
    return (
        StoredTable(spark, output_folder(spark, output_dir, name)).replace(rows).read()
    )


def publish_if_requested(
    rows: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    """Publish a job's result alongside its other outputs if ``output_dir`` is set."""
    return rows if output_dir is None else publish(rows, output_dir, name)
