"""Mix sources to target weights using systematic sampling.

Within a source, documents are assigned consecutive intervals whose length is their expected copy count. The intervals
are shifted by a single random offset, and a document is sampled once per integer in its interval, so its copy count
is the expected count rounded up or down. Documents are sorted by size so that rounding errors cancel: each source
deviates from its target by less than the size of its largest document, regardless of document count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from spendloom.functions.common import ColumnOrName, as_column
from spendloom.llm.rows import wrap_rows, null_safe_key, unwrap_rows
from spendloom.llm.words import word_count
from spendloom.operators.ordered import OrderedGroups, number_rows
from spendloom.sources.scratch import stage

# Decimals keep the sums of expected copy counts exact and independent of partitioning.
_RATE_TYPE = "decimal(22, 16)"
_COUNT_TYPE = "decimal(14, 0)"
_OFFSET_STEPS = 10**9

_SAMPLING_ORDER = ("size", "draw", "serial")


def plan_mix(
    documents_df: DataFrame,
    weights_df: DataFrame,
    size: ColumnOrName | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` and number of ``copies``, and its source's ``source_size`` and ``target``.

    Both inputs need a ``source`` column, and ``weights_df`` also needs ``weight``. A budget of ``share`` times the
    total size (word count by default) is allocated to sources by weight. Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed by weight. The mix is reproducible for a given seed.

    Null is treated as a regular source. Sources with zero size or no positive weight get no copies, and duplicate
    weight entries resolve to the maximum. Null texts and sizes count as 0. Duplicate rows are separate documents,
    and rows with the same source, size and ``doc_id`` may swap copy counts between runs.
    """
    sampled_df = _assign_copy_counts(
        documents_df, weights_df, size, share, max_copies, seed
    )
    return unwrap_rows(sampled_df, "size", "source_size", "target", "copies")


def mix_documents(
    documents_df: DataFrame,
    weights_df: DataFrame,
    size: ColumnOrName | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document unchanged, repeated according to its copy count from :func:`plan_mix`."""
    sampled_df = _assign_copy_counts(
        documents_df, weights_df, size, share, max_copies, seed
    )
    return unwrap_rows(
        sampled_df.select("row", explode(array_repeat(lit(0), "copies")))
    )


def build_cyclic_weights(
    documents_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources_df = number_rows(
        documents_df.select("source").distinct(),
        [asc_nulls_last("source")],
        "turn",
        first=0,
    )
    weight_index = (col("turn") % len(weights)).cast("int")
    return sources_df.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _assign_copy_counts(
    documents_df: DataFrame,
    weights_df: DataFrame,
    size: ColumnOrName | None,
    share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    if share < 0 or max_copies < 1:
        raise ValueError(
            "the share can't be negative, and at least one copy must be allowed"
        )
    doc_size = greatest(
        word_count("text") if size is None else as_column(size).cast("long"), lit(0)
    )
    wrapped_df = wrap_rows(
        documents_df,
        source=null_safe_key("source"),
        size=doc_size,
        draw=xxhash64(lit(seed), "doc_id"),
    )
    # The unique row ID is a tiebreaker that allows even identical rows to be split across segments.
    groups = OrderedGroups(
        wrapped_df.withColumn("serial", monotonically_increasing_id()),
        ["source"],
        _SAMPLING_ORDER,
    )

    source_sizes_df = groups.rows.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights_df = weights_df.groupBy(null_safe_key("source").alias("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    targets_df = _with_targets(
        source_sizes_df.join(source_weights_df, "source", "left"), share, max_copies
    )
    rate = least(coalesce(try_divide("target", "source_size"), lit(0)), lit(max_copies))
    offset = pmod(xxhash64(lit(seed), "source"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    rates_df = targets_df.withColumns(
        {"expected": rate.cast(_RATE_TYPE), "offset": offset.cast(_RATE_TYPE)}
    )
    ranked_df = groups.running_totals(rates_df, {"position": lit(1)})

    # The expected copy count is constant within a source, so its prefix sum is position * expected.
    end = col("position").cast(_COUNT_TYPE) * col("expected") + col("offset")
    start = (col("position") - 1).cast(_COUNT_TYPE) * col("expected") + col("offset")
    return ranked_df.withColumn("copies", (floor(end) - floor(start)).cast("int"))


def _with_targets(sources_df: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the allocation per unit weight until uncapped sources use the remaining budget."""
    staged = stage(
        sources_df.withColumn("weight", greatest("weight", lit(0.0))),
        size=F.sum("source_size"),
    )
    budget = share * (staged.metrics["size"] or 0)
    cap = col("source_size") * max_copies
    weight = col("weight")
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        totals = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        num_capped, capped_size, uncapped_weight = staged.rows.agg(*totals).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return staged.rows.withColumn("target", least(weight * level, cap))
        level = (budget - (capped_size or 0)) / uncapped_weight
        prev_num_capped = num_capped
