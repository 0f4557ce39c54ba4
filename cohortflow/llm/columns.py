"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of an array with an associative function, e.g. its prefix sums.

    Uses stride doubling, O(n log n), because appending to an accumulator would copy it per element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, items, scan_step)

    return bind(values, scan)


def count_less_than(sorted_values: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_values, candidate - 1) < value, candidate).otherwise(
            count
        )

    max_exponent = F.log2(F.greatest(F.size(sorted_values), F.lit(1))).cast("int")
    return F.aggregate(F.sequence(max_exponent, F.lit(0)), F.lit(0), search_step)


def document_key(doc_id: str, text: str) -> Column:
    """Build a non-null join key that sorts by id, nulls last. Only duplicate rows share a key."""
    return F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that Spark can't inline it into downstream filters or lambdas."""
    return df.withColumn(name, F.explode(F.array(value)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row and add its fields, replacing columns of the same names."""
    temp_col = unique_column_name(df, "fields")
    computed = with_column_evaluated_once(df, temp_col, struct)
    fields = computed.schema[temp_col].dataType.names
    return computed.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def bounded_sample(df: DataFrame, size: int, *keys: Column | str) -> DataFrame:
    """Deterministically sample at most `size` rows by taking those with the lowest key hashes.

    A pre-filter reduces the input to about `2 * size` rows, regardless of the partition count.
    """
    unit_hash = F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
    return df.where(unit_hash * df.count() < 2 * size).orderBy(unit_hash).limit(size)


def probably_among(
    rows: DataFrame, wanted: DataFrame, key: str, log2_bits: int = 26
) -> DataFrame:
    """Pre-filter `rows` to those whose key may be in `wanted`, without shuffling `rows`.

    Like a Bloom filter, this allows false positives but no false negatives, so it must be followed
    by an exact join.
    """
    return split_by_bitmap(rows, wanted, key, log2_bits)[0]


def split_by_bitmap(
    rows: DataFrame, wanted: DataFrame, key: str, log2_bits: int = 26
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling it, into possible matches and definite non-matches.

    The keys in `wanted` are hashed into a bitmap. Only its 2 ** (log2_bits - 6) words are
    broadcast, regardless of the key count. Each row ends up in exactly one of the two DataFrames.
    """
    bit_index = F.shiftrightunsigned(F.xxhash64(key), 64 - log2_bits)
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    index_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    bitmap = F.broadcast(
        wanted.groupBy(word_index.alias(index_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    is_set = (word_index == F.col(index_col)) & (F.col(bits_col).bitwiseAND(mask) != 0)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )
