"""Jobs that classify by R&D intensity and build the crosswalks."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from sectorlink.jobs.dataset import Dataset, output_folder, publish
from sectorlink.plans import crosswalk, intensity, release
from sectorlink.plans.employment import compute_bridge_weights
from sectorlink.plans.layouts import REQUIRED_KINDS
from sectorlink.plans.sheets import listed_codes


def crosswalk_long(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    editions: Collection[int] | None = None,
) -> DataFrame:
    """Publish every national code with its accounts activities, international codes and class.

    If ``editions`` is set, this job, ``crosswalk_wide`` and ``intensity_by_group`` read only those
    editions' sheets and write to ``<name>_extract``, leaving the full table untouched.
    """
    get_sheet = release.with_materialized_mappings(
        Dataset(spark, data_dir, editions).sheet
    )
    links_df = release.build_crosswalk(get_sheet).drop("row_no")
    return publish(links_df, output_dir, _table_name(release.LONG_OUTPUT, editions))


def crosswalk_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    editions: Collection[int] | None = None,
) -> DataFrame:
    """Publish the classification as the wide crosswalk, with one row per subclass."""
    wide_df = Dataset(spark, data_dir, editions).sheet("wide")
    return publish(wide_df, output_dir, _table_name(release.WIDE_OUTPUT, editions))


def intensity_by_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    editions: Collection[int] | None = None,
) -> DataFrame:
    """Publish each manufacturing group's class, with per-rule evidence and sector aliases."""
    evidence_df = Dataset(spark, data_dir, editions).evidence
    return publish(
        evidence_df, output_dir, _table_name(release.EVIDENCE_OUTPUT, editions)
    )


def _table_name(name: str, editions: Collection[int] | None) -> str:
    return name if editions is None else f"{name}_extract"


def release_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
    n_parts: int = 2,
) -> DataFrame:
    """Publish the three outputs with a simulated restart and return the stored row counts.

    The first run stops after one table. The second resumes from persisted state only, as it would
    after a crash. Reruns are idempotent for the same ``label``, which defaults to a fingerprint of
    the input files. A failure loses only one of the ``n_parts`` parts of a single table.
    """
    dataset = Dataset(spark, data_dir)
    label = label or dataset.fingerprint(f"raw_{kind}" for kind in REQUIRED_KINDS)
    release_dir = output_folder(spark, output_dir, "release")
    release.TableRelease(spark, release_dir, n_parts).publish(
        dataset.sheet, label, max_tables=1
    )
    resumed_release = release.TableRelease(spark, release_dir, n_parts)
    resumed_release.publish(dataset.sheet, label)
    return resumed_release.inventory()


def sector_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturing group with its two short sector aliases."""
    return intensity.add_sector_aliases(Dataset(spark, data_dir).sheet("wide"))


def intensity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map R&D-intensity classes through the bridge and flag one-to-one edges."""
    return intensity.list_rated_edges(Dataset(spark, data_dir).rated_edges)


def intensity_by_group_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each manufacturing group exactly once, using only one-to-one edges."""
    dataset = Dataset(spark, data_dir)
    return intensity.classify_groups_strictly(
        dataset.sheet("wide"), dataset.rated_edges
    )


def product_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product to one international class and one R&D class, so trade joins don't fan out."""
    return Dataset(spark, data_dir).product_classes


def crosswalk_wide_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the class and sector aliases to the wide crosswalk, which is published without them."""
    dataset = Dataset(spark, data_dir)
    return intensity.classify_subclasses(dataset.sheet("wide"), dataset.verdicts)


def crosswalk_inherited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed code, with mappings inherited from its nearest mapped ancestor."""
    dataset = Dataset(spark, data_dir)
    codes_df = listed_codes(dataset.sheet("long"))
    return crosswalk.inherit_mappings(
        codes_df, dataset.mappings(dataset.unnamed_evidence)
    )


def reverse_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the national codes, activities and classes that each international code maps to."""
    dataset = Dataset(spark, data_dir)
    return crosswalk.build_reverse_links(
        dataset.sheet("long"), dataset.mappings(dataset.unnamed_evidence)
    )


def accounts_isic_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts activities to international divisions through their shared subclasses."""
    dataset = Dataset(spark, data_dir)
    return crosswalk.link_activities_to_divisions(
        dataset.sheet("long"), dataset.mappings()
    )


def product_industry_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map traded products to national industries and then to industrial-policy missions."""
    dataset = Dataset(spark, data_dir)
    return crosswalk.link_products(
        *map(dataset.sheet, ["products", "bridge", "missions"])
    )


def bridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute employment weights for allocating an international code's value across its edges."""
    dataset = Dataset(spark, data_dir)
    return compute_bridge_weights(dataset.sheet("bridge"), dataset.register)
