"""Mix sources to target weights by fitting whole documents to each source's word budget.

Each source is first repeated in full as many times as its target allows. The remaining budget is a
subset-sum problem, solved on a histogram of document lengths rather than on individual documents.
The histogram is small: n words yield at most sqrt(2n) distinct lengths. The solution gives the
number of documents to sample per length, and a seeded hash selects them.

Most of the remainder is allocated proportionally across lengths, and a knapsack solver fills a
reserved portion. While a closer fit may exist, this is retried with a larger reserve, up to the
whole remainder.
"""

import zlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.columns import (
    unique_column_name,
    text_or_empty,
    with_column_evaluated_once,
    word_count,
)
from cohortflow.operators.ranking import with_row_index
from cohortflow.session import add_library_to_worker_path
from cohortflow.storage import materialize

_LOG2_BUCKETS = 12
_KNAPSACK_WORDS = 1 << 12


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    budget: int | None = None,
    max_repeats: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `weights` is a mapping from source to weight, or a DataFrame with those two columns. `budget`
    words (default: the corpus word count) are split across sources by weight. Each target is capped
    at `max_repeats` times the source size, and the excess is redistributed by weight. Adds the
    columns `size` (word count), `source_size`, `target`, `copies` and `taken` (size * copies). After
    the full passes, each source gets as close to its target as whole documents allow.

    Null or blank texts have size 0 and are never sampled. Null is treated as a separate source, and
    sources without a weight are not sampled. Duplicate rows count as separate documents. Documents
    of equal size are ranked by a hash of seed, id and text, so results are deterministic. Empty
    input returns an empty DataFrame.
    """
    add_library_to_worker_path(docs.sparkSession)
    key_col, hash_col, allocation_col = (
        unique_column_name(docs, prefix) for prefix in ("cell", "draw", "share")
    )
    # Bucket by hash to avoid skew: a single (source, size) group may hold most of the documents.
    bucket_key = F.struct(
        _source_key(source).alias("source"),
        word_count(text_or_empty(text)).alias("size"),
        F.shiftright(hash_col, 64 - _LOG2_BUCKETS).alias("bucket"),
    )
    bucketed = with_column_evaluated_once(
        docs.withColumn(hash_col, F.xxhash64(F.lit(seed), doc_id, text)),
        key_col,
        bucket_key,
    )
    bucket_counts = materialize(
        bucketed.select(f"{key_col}.*").groupBy("source", "size", "bucket").count()
    )
    length_counts = bucket_counts.groupBy("source", "size").agg(
        F.sum("count").alias("documents")
    )
    targets = _compute_source_targets(
        length_counts, _build_weight_table(docs, weights), budget, max_repeats
    )
    running_count = F.sum("count").over(
        Window.partitionBy("source", "size").orderBy("bucket")
    )
    allocations = (
        bucket_counts.withColumn("earlier", running_count - F.col("count"))
        .join(
            _with_quotas(length_counts.join(targets, "source"), max_repeats, seed),
            ["source", "size"],
        )
        .select(
            F.struct("source", "size", "bucket").alias(key_col),
            F.struct("source_size", "target", "documents", "quota", "earlier").alias(
                allocation_col
            ),
        )
    )
    allocation = F.col(allocation_col)
    rank = allocation["earlier"] + F.row_number().over(
        Window.partitionBy(key_col).orderBy(hash_col)
    )
    base_copies = F.call_function("div", allocation["quota"], allocation["documents"])
    copies = base_copies + (rank <= allocation["quota"] % allocation["documents"]).cast(
        "long"
    )
    planned = bucketed.join(allocations, key_col).withColumns(
        {
            "size": F.col(key_col)["size"],
            "source_size": allocation["source_size"],
            "target": allocation["target"],
            "copies": copies,
        }
    )
    return planned.withColumn("taken", F.expr("size * copies")).drop(
        key_col, hash_col, allocation_col
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | DataFrame, **options
) -> DataFrame:
    """Return each input row, unchanged, once per copy assigned by `plan_mix` with these options."""
    column_names = ("doc_id", "text", "source")
    packed = docs.select(
        *(options.pop(name, name) for name in column_names), F.struct("*")
    )
    planned = plan_mix(packed.toDF(*column_names, "row"), weights, **options)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return planned.select("row", copies).select("row.*")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by name with nulls last."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    sources = sources.withColumns({"corpus": F.lit(0), "unnamed": F.isnull("source")})
    ranked = with_row_index(sources, "rank", "corpus", ["unnamed", "source"])
    weight_index = (F.col("rank") % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, cycle)))[weight_index].alias("weight")
    )


def fit_budget(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    max_repeats: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the number of copies to sample per size. `sizes` must be positive and ascending."""
    total_words = int(sizes @ counts)
    full_passes, remainder = divmod(
        min(budget, max_repeats * total_words), max(total_words, 1)
    )
    extra = _allocate_proportionally(
        sizes, counts, max(remainder - _KNAPSACK_WORDS, 0), rng
    )
    # Try one copy of every unselected document before considering further repeats.
    pools = [counts - extra, counts * max(max_repeats - full_passes - 1, 0)]
    order = rng.permutation(len(sizes))
    items = [
        (i, quantity)
        for pool in pools
        for i in order
        for quantity in _binary_split(int(pool[i]))
    ]
    item_words = [int(sizes[i]) * quantity for i, quantity in items]
    for item_index in nearest_subset_sum(item_words, remainder - int(sizes @ extra)):
        size_index, quantity = items[item_index]
        extra[size_index] += quantity

    def absolute_error(allocation: np.ndarray) -> int:
        return abs(remainder - int(sizes @ allocation))

    # Every sum is a multiple of the GCD of the sizes, so an error within half the GCD is optimal.
    reserve = _KNAPSACK_WORDS
    size_gcd = int(np.gcd.reduce(sizes))
    while reserve < remainder and 2 * absolute_error(extra) > size_gcd:
        reserve = 4 * max(reserve, int(sizes[-1]))
        initial = _allocate_proportionally(
            sizes, counts, max(remainder - reserve, 0), rng
        )
        unallocated = remainder - int(sizes @ initial)
        for max_copies in sorted({1, max_repeats - full_passes}):
            added = _solve_bounded_knapsack(
                sizes, max_copies * counts - initial, unallocated, order
            )
            extra = min(extra, initial + added, key=absolute_error)
    return full_passes * counts + extra


def nearest_subset_sum(amounts: Sequence[int], target: int) -> list[int]:
    """Return the indexes of the positive amounts whose sum is closest to `target`.

    Ties go to the lower sum. Later amounts are used only if the earlier ones can't reach the target
    exactly.
    """
    reachable = np.zeros(2 * target + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for index, amount in enumerate(amounts):
        if reachable[target]:
            break
        sums = amount + np.flatnonzero(reachable[:-amount] & ~reachable[amount:])
        reachable[sums], backpointers[sums] = True, index
    sums = np.flatnonzero(reachable)
    remaining = int(sums[np.argmin(np.abs(sums - target))])
    selected = []
    while remaining:
        selected.append(int(backpointers[remaining]))
        remaining -= amounts[selected[-1]]
    return selected


def _solve_bounded_knapsack(
    sizes: np.ndarray, available: np.ndarray, target: int, order: np.ndarray
) -> np.ndarray:
    """Return the count per size, up to `available`, whose total is closest to `target`.

    Counts are split into powers of two and processed largest first, pruning sums that can no longer
    be the closest. This bounds the number of states by a small multiple of the sum of the sizes,
    however large the target is.
    """
    max_counts = np.minimum(available, target // sizes + 1)
    items = [
        (i, quantity)
        for i in order
        for quantity in _power_of_two_split(int(max_counts[i]))
    ]
    sums = np.zeros(1, np.int64)
    unprocessed_words = int(sizes @ max_counts)
    history = []
    for i, quantity in sorted(items, key=lambda item: -item[1]):
        if sums[-1] == target:
            break
        item_words = int(sizes[i]) * quantity
        unprocessed_words -= item_words
        merged = np.sort(np.concatenate([sums, sums + item_words]), kind="stable")
        merged = merged[np.diff(merged, prepend=-1) > 0]
        low, high = np.searchsorted(merged, [target - unprocessed_words, target])
        candidate_sums = merged[max(low - 1, 0) : high + 1]
        history.append(
            (i, quantity, np.setdiff1d(candidate_sums, sums, assume_unique=True))
        )
        sums = candidate_sums
    remaining = int(sums[np.argmin(np.abs(sums - target))])
    allocation = np.zeros_like(available)
    for i, quantity, new_sums in reversed(history):
        if remaining in new_sums:
            allocation[i] += quantity
            remaining -= int(sizes[i]) * quantity
    return allocation


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate up to `budget` words, sampling the same fraction of each size to avoid length bias."""
    allocation = np.zeros_like(counts)
    fraction = budget / max(int(sizes @ counts), 1)
    expected_words = allocated_words = 0
    for i in reversed(range(len(sizes))):
        size, count = int(sizes[i]), int(counts[i])
        expected_words += fraction * size * count
        desired_count = int((expected_words - allocated_words) / size + rng.random())
        allocation[i] = max(
            0, min(desired_count, count, (budget - allocated_words) // size)
        )
        allocated_words += size * int(allocation[i])
    return allocation


def _binary_split(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and a remainder, whose subset sums cover every number up to `count`."""
    power = 1
    while count > 0:
        yield min(power, count)
        count, power = count - power, 2 * power


def _power_of_two_split(count: int) -> Iterator[int]:
    """Yield powers of two, each once or twice, whose subset sums cover every number up to `count`."""
    power = 1
    while count > 0:
        repeats = 2 - count % 2
        yield from [power] * repeats
        count, power = (count - repeats) // 2, 2 * power


def _source_key(source: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _build_weight_table(
    docs: DataFrame, weights: Mapping[str | None, float] | DataFrame
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
    positive_weights = weights.toDF("name", "weight").where("weight > 0")
    return positive_weights.groupBy(_source_key("name").alias("source")).agg(
        F.max("weight").alias("weight")
    )


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, budget: int | None, max_repeats: int
) -> DataFrame:
    """Compute each source's word target by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    sources = materialize(
        length_counts.groupBy("source")
        .agg(F.expr("sum(size * documents) AS source_size"))
        .join(weights, "source", "left")
        .withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)))
    )
    cap = max_repeats * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * F.col("weight") > cap
        corpus_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        remaining = ((corpus_words or 0) if budget is None else budget) - (
            capped_words or 0
        )
        if not uncapped_weight or remaining / uncapped_weight <= words_per_weight:
            break
        words_per_weight = remaining / uncapped_weight
    target = F.least(words_per_weight * F.col("weight"), cap.cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def _with_quotas(length_counts: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """Add `quota`, the total number of copies to sample from each (source, size) group."""

    def compute_quotas(source: pd.DataFrame) -> pd.DataFrame:
        source = source.sort_values("size").assign(quota=0)
        has_words = source["size"] > 0
        sizes, counts = (
            source.loc[has_words, name].to_numpy() for name in ("size", "documents")
        )
        rng = np.random.default_rng(
            zlib.crc32(f"{seed}{source['source'].iloc[0]}".encode())
        )
        budget = round(source["target"].iloc[0])
        source.loc[has_words, "quota"] = fit_budget(
            sizes, counts, budget, max_repeats, rng
        )
        return source

    schema = length_counts.withColumn("quota", F.lit(0).cast("long")).schema
    return length_counts.groupBy("source").applyInPandas(compute_quotas, schema)
