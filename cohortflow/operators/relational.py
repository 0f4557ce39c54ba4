"""Common relational DataFrame operations."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_computed_columns(
    df: DataFrame, dropping: Sequence[str] = (), **columns: str
) -> DataFrame:
    """Add columns from SQL expressions, evaluating each exactly once per row.

    With `withColumns`, Spark inlines a column's expression into every filter and lambda that uses
    it, so a timestamp would be reparsed for each comparison. Generator output is never inlined,
    and filters on the other columns are still pushed down to the scan.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in columns.items())
    projection = f"* EXCEPT ({', '.join(dropping)})" if dropping else "*"
    return df.selectExpr(projection, f"inline(array(named_struct({fields})))")


def shared(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that branches of a plan can reuse `df` without recomputing it.

    Spark only reuses a shuffle between identical subplans. The barrier blocks filter and projection
    pushdown from each branch, so `df` should have few columns and end in a shuffle.
    """
    return df.selectExpr("inline(array(struct(*)))")


def semi_join_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Semi-join `df` to the cohort's subjects after its existing filters are applied.

    Joining directly on `subject_key` would let Spark push the join down to the scan, shuffling the
    whole table if the cohort is too large to broadcast.
    """
    keyed_df = with_computed_columns(df, _subject="subject_key")
    subjects = cohort.selectExpr("subject_key AS _subject")
    return keyed_df.join(subjects, "_subject", "semi").drop("_subject")


def fingerprint(df: DataFrame) -> str:
    """Return a short hash of the DataFrame's contents, independent of row order."""
    hash_sum = df.selectExpr("sum(cast(xxhash64(*) AS decimal(38)))").first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    first, *rest = dfs = list(dfs)
    if not rest:
        return first
    # Spark reanalyzes both inputs of every union, so a balanced tree is cheaper than a chain.
    middle = len(dfs) // 2
    left = union_all(dfs[:middle])
    right = union_all(dfs[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping keys, allowing skewed partitions to be split.

    Adaptive query execution (AQE) only splits a skewed partition if both sides come directly from
    a shuffle. The aggregate is already partitioned by its keys and would skip that shuffle, so it
    is rebalanced first. This is cheap because it is the smaller side of the join.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, using partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(*df.columns)


def get_single_row_per_key(
    df: DataFrame, keys: Sequence[str], count_column: str, strict: bool = False
) -> DataFrame:
    """Return each key's row count as `count_column`, plus its values if it has exactly one row.

    For duplicate keys, the non-key columns are null, or the job fails if `strict` is set.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    grouped_df = df.groupBy(*keys).agg(
        F.count("*").alias(count_column), F.first(values).alias("_only")
    )
    on_duplicate = (
        F.raise_error("expected at most one row per group") if strict else F.lit(None)
    )
    single_row = F.when(F.col(count_column) == 1, F.col("_only")).otherwise(
        on_duplicate
    )
    return grouped_df.withColumn("_only", single_row).select(
        *keys, count_column, "_only.*"
    )
