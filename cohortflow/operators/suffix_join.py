"""String suffix matching implemented as an equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.relational import join_aggregate, shared


def suffix_join(
    df: DataFrame, text_column: str, suffixes_df: DataFrame, suffix_column: str
) -> DataFrame:
    """Join each row to every distinct suffix of the same subject that `text_column` ends with.

    Candidate suffixes are extracted for each of the subject's suffix lengths and then equi-joined.
    The cost per row depends on the string length rather than the number of suffixes.
    """
    suffixes_df = shared(suffixes_df.select("subject_key", suffix_column).distinct())
    lengths_df = suffixes_df.groupBy("subject_key").agg(
        F.collect_set(F.length(suffix_column)).alias("_lengths")
    )
    candidate_suffixes = F.expr(
        f"transform(filter(_lengths, n -> n <= length({text_column})), n -> right({text_column}, n))"
    )
    candidates_df = join_aggregate(df, lengths_df, ["subject_key"]).withColumn(
        suffix_column, F.explode(candidate_suffixes)
    )
    return candidates_df.drop("_lengths").join(
        suffixes_df, ["subject_key", suffix_column]
    )
