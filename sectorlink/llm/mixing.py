"""Mix sources to target weights with Pareto order sampling, using only native Spark expressions.

Each document has an expected number of copies. The integer part is always included, and the
fractional part is the inclusion probability of one extra copy. Documents are ranked by their random
odds divided by their inclusion odds (Rosen, "On sampling with probability proportional to size",
1997), and each source takes its top-ranked documents, up to a predetermined sample size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlink.llm.tasks import (
    DOCUMENT_KEY,
    checkpoint,
    document_key,
    document_tiebreaker,
)
from sectorlink.llm.words import WORD_PATTERN
from sectorlink.operators.groups import join_totals
from sectorlink.operators.joins import equi_join
from sectorlink.operators.ordering import add_row_numbers

# Quantize preferences to this many steps per doubling, to keep their cardinality per source low.
_STEPS_PER_DOUBLING = 8
_UNIFORM_STEPS = 1 << 52


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    total_share: float = 1.0,
    max_copies: int = 4,
    preference: Callable[[Column], Column] | None = None,
    count_documents: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` to sample of each ``doc_id``, ``text`` and ``source`` row.

    Sizes are word counts. ``weight_fn`` adds a ``weight`` column to a DataFrame of ``source`` and
    ``source_size``. A budget of ``total_share`` times the corpus size is allocated by these
    weights. Each source is capped at ``max_copies`` times its own size, and the excess is
    redistributed to the others. Within a source, expected copies are proportional to
    ``preference``, up to the same cap. That function receives the size column and may also
    reference columns of ``docs``. The sample size is fixed in words, which keeps each source within
    half a document of its target, or in documents if ``count_documents`` is set.

    Returns one row per input row, with the document key, ``source``, ``size``, ``source_size``,
    ``target``, ``expected`` and ``copies``. A null source is treated as a regular source. Rows with
    null or empty text, a non-positive preference or no positive source weight get zero copies.
    Duplicate rows are sampled independently, ties are broken by document key, and the result is
    deterministic.
    """
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    raw_preference = (
        F.lit(1.0) if preference is None else preference(F.col("_size")).cast("double")
    )
    step = F.round(F.log2(F.nanvl(raw_preference, F.lit(0.0))) * _STEPS_PER_DOUBLING)
    quantized = F.when(F.col("_size") > 0, F.pow(2.0, step / _STEPS_PER_DOUBLING))
    doc_sizes = docs.withColumn("_size", word_count).select(
        *document_key(),
        "source",
        F.col("_size").alias("size"),
        quantized.alias("preference")
    )
    repeat_index = F.explode(F.sequence(F.lit(1), "count")).alias("repeat")
    doc_sizes = checkpoint(
        doc_sizes.groupBy(*doc_sizes.columns)
        .count()
        .select(*doc_sizes.columns, repeat_index)
    )

    aggregates = F.count("*").alias("n_rows"), F.sum("size").alias("size")
    preference_stats = checkpoint(
        doc_sizes.groupBy("source", "preference").agg(*aggregates)
    )
    sources = preference_stats.groupBy("source").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("size").alias("source_size")
    )
    targets = _allocate_targets(checkpoint(weight_fn(sources)), total_share, max_copies)
    rates = checkpoint(_compute_sampling_rates(preference_stats, targets, max_copies))

    uncapped = F.coalesce(F.col("rate") * F.col("preference"), F.lit(0.0))
    expected = F.least(F.round(uncapped, 12), F.lit(float(max_copies)))
    with_expected = join_totals(doc_sizes, rates, ["source"], "n_rows").withColumn(
        "expected", expected
    )
    sampled = _draw_sample(
        with_expected, F.lit(1) if count_documents else F.col("size"), seed
    )
    copies = F.floor("expected") + F.col("is_drawn").cast("long")
    output_columns = [
        *DOCUMENT_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "expected",
    ]
    return sampled.select(*output_columns, copies.alias("copies"))


def replicate_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, by its ``copies`` in ``mix``.

    Rows with the same id, text and source are treated as one document, represented by the row whose
    other columns sort first as JSON.
    """
    keys = [*DOCUMENT_KEY, "source"]
    copies = mix.filter("copies > 0").select(*keys, "copies")
    keyed_docs = docs.select(*document_key(), "source", F.struct("*").alias("document"))
    grouped = (
        keyed_docs.unionByName(copies, allowMissingColumns=True)
        .repartition(*keys)
        .groupBy(*keys)
    )
    document = F.min_by("document", document_tiebreaker("document")).alias("document")
    doc_copies = grouped.agg(document, F.sum("copies").alias("copies"))
    return doc_copies.select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")


def cycling_weights(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Return a function assigning ``weights`` round-robin to sources in code-point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(sources, [F.asc_nulls_last("source")], "place")
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn("weight", F.lit(list(weights))[weight_index]).drop(
            "place"
        )

    return assign_weights


def _allocate_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target``, raising the words per unit weight until the budget is allocated."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_copies)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, remaining_words, remaining_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size") * total_share
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = remaining_words / remaining_weight
        prev_n_capped = n_capped


def _compute_sampling_rates(
    preference_stats: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Compute the ``rate`` (expected copies per unit of preference) that meets each source's target.

    Each preference value yields a candidate rate, assuming that exactly the documents above it are
    capped. No candidate exceeds the true rate and the correct cutoff attains it, so the true rate
    is the maximum.
    """
    running_window = Window.partitionBy("source").orderBy("preference")
    capped_size = F.sum("size").over(Window.partitionBy("source")) - F.sum("size").over(
        running_window
    )
    weighted_size = F.sum(F.col("size") * F.col("preference")).over(running_window)
    rate = (F.col("target") - max_copies * capped_size) / weighted_size
    eligible = preference_stats.filter("preference > 0").select(
        "source", "preference", "size"
    )
    candidate_rates = equi_join(targets, eligible, ["source"], "left").withColumn(
        "rate", rate
    )
    by_source = candidate_rates.groupBy("source", "n_rows", "source_size", "target")
    return by_source.agg(F.max("rate").alias("rate"))


def _draw_sample(df: DataFrame, measure: Column, seed: int) -> DataFrame:
    """Flag as ``is_drawn`` the top-ranked rows of each source that best match its sample size.

    A source with n rows is split into about sqrt(n) rank bands of about sqrt(n) rows each. Running
    totals are computed across bands and within each band, so no task processes a whole source.
    """
    row_hash = F.xxhash64(F.lit(seed), *DOCUMENT_KEY, "repeat")
    uniform = (F.pmod(row_hash, F.lit(_UNIFORM_STEPS)) + 0.5) / _UNIFORM_STEPS
    probability = F.col("expected") - F.floor("expected")
    rank = F.col("rank")
    odds_ratio = F.try_divide(uniform / (1 - uniform), probability / (1 - probability))
    df = df.withColumns(
        {
            "chance": probability,
            "rank": odds_ratio,
            "measure": F.when(probability > 0, measure).otherwise(0),
        }
    )
    # Log ranks are roughly logistically distributed, regardless of the inclusion probabilities.
    # Zero-probability rows add nothing to the totals and are spread the same way to avoid skew.
    log_rank = F.log(F.coalesce(rank, uniform / (1 - uniform)))
    df = checkpoint(df.withColumn("band", F.floor(log_rank * F.sqrt("n_rows") / 8)))

    keys = ["source", "band"]
    bands = df.groupBy(*keys).agg(
        F.sum("measure").alias("measure"),
        F.sum(F.col("measure") * F.col("chance")).alias("due"),
    )
    source_window = Window.partitionBy("source")
    band_offset = F.sum("measure").over(source_window.orderBy("band")) - F.col(
        "measure"
    )
    budgets = bands.select(
        *keys,
        (F.round(F.sum("due").over(source_window), 3) - band_offset).alias("room")
    )
    band_window = Window.partitionBy(*keys).orderBy(rank, *DOCUMENT_KEY, "repeat")
    midpoint = F.sum("measure").over(band_window) - F.col("measure") / 2
    with_budget = equi_join(df.withColumn("midpoint", midpoint), budgets, keys)
    is_drawn = (F.col("chance") > 0) & (F.col("midpoint") < F.col("room"))
    return with_budget.withColumn("is_drawn", is_drawn)
