"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

_COMMON_WORDS = (
    "the the the the of of and and to a in is that it for was on with as be by".split()
)
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()


def generate_text(seed, num_words=120):
    """Generate pseudo-English from common and random words, in ten-word sentences, three per line."""
    rng = random.Random(seed)

    def generate_word():
        return (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    sentences = [
        " ".join(generate_word() for _ in range(10)).capitalize() + "."
        for _ in range(num_words // 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def row(doc_id, text, source="a", lang="en"):
    return doc_id, text, lang, source, text and len(text) or 0


EDGE_CASE_ROWS = [
    row(1, None),
    row(2, ""),
    row(3, " \t\n\x0b\x0c\r\n"),
    row(4, "one"),
    row(5, "Two  WORDS", source=None),
    row(
        6,
        "Ünï\u00a0cödé 😀 İ ß\u2028x \x00 \x1c y\u3000 z\r\n<|endoftext|> it's  \n",
        lang=None,
    ),
    row(None, generate_text("unnamed")),
    row(None, None, None, None),
    row(7, generate_text("twice"), source=""),
    row(7, generate_text("twice"), source=""),
    row(7, generate_text("same id, other text"), source="b"),
    row(8, generate_text("long", 40_000), source="b"),
    row(-9, generate_text("twice"), source="é"),
]


def create_docs_df(spark, rows, num_partitions=None):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, values)) for values in rows], SCHEMA
    )
    docs_df = spark.createDataFrame(table)
    return (
        docs_df.repartition(num_partitions) if num_partitions else docs_df.coalesce(2)
    )


def texts(spark, *contents):
    return create_docs_df(
        spark, [row(doc_id, text) for doc_id, text in enumerate(contents)]
    )


def with_conflicting_columns(docs_df, *output_columns):
    """Add columns whose names collide with an operator's output and intermediate columns."""
    intermediate_columns = ("_fields", "_document", "row", "col", "count")
    return docs_df.withColumns(
        {name: F.lit("mine") for name in (*intermediate_columns, *output_columns)}
    )


def collect_sorted(df):
    return sorted(df.collect(), key=lambda record: record.doc_id)


def read_table_rows(data_dir, table_name="documents"):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [tuple(record.values()) for record in table.to_pylist()]
