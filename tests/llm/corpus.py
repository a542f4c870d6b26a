"""Synthetic texts and DataFrame helpers for the corpus operator tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Edge cases that tokenizers and word splitters tend to get wrong.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   words  ",
    "It's 12.50, isn't it... WE'LL see,.a.b",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>.",
    "école e\u0301cole \u0301alone İstanbul ΟΔΟΣ Straße ǅ ﬁn",
    "no\u00a0break\u2003em\u3000wide\x85next\x1cfile\x00nul\ufeff\u200b",
    "▁marks ▁▁ of▁spaces",
    "日本語のテキスト、句読点。 한국어 \U0001f332\U0001f332 \U0010ffff",
    "indented:\n" + " " * 37 + "code();\r\n",
    " " * 700,
    "a" * 3001,
    "ab" * 400 + "=" * 333,
]


def generate_text(num_words, seed=0):
    """Generate a text of random synthetic words with few duplicates."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "con",
        "der",
        "el",
        "fi",
        "gor",
        "hu",
        "in",
        "ka",
        "lo",
        "mer",
        "tion",
    ]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, without starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(names, lit("clutter")))


def read_column_by_id(data_dir, table, column):
    """Read a sample table column into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
