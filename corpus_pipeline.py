"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesbook.llm import jobs
from duesbook.llm.encoding import encode_chunks
from duesbook.llm.mixing import mix_whole_texts
from duesbook.llm.near_duplicates import drop_near_duplicates
from duesbook.llm.packing import pack_chunks
from duesbook.llm.quality import fit_quality, quality_score
from duesbook.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    The score depends only on the text, so duplicate rows and null ids get no special handling. Null
    or blank text scores the mean label. If there are no usable labels, all documents are kept.
    """
    labels = jobs.read_corpus(spark, sf_dir, "labels").filter(~jobs.is_held_out())
    model = fit_quality(jobs.read_corpus(spark, sf_dir, "documents"), labels)
    return docs.filter(quality_score(spark, model) >= jobs.LEAST_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Rows with null or blank text, or a null id, are never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting zero to three copies of each.

    Texts are never truncated, so the copy count of the document that crosses a source's target is
    rounded to the nearest integer; identical rows are rounded the same way. Null is treated as a
    separate source. Documents with no words contribute nothing to the mix and are dropped.
    """
    return mix_whole_texts(docs, jobs.source_targets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence.

    Upsampled documents are packed once per copy. Null text encodes to just the end token.
    """
    tokenizer_path = jobs.tokenizer_file(jobs.PACKING_TOKENIZER)
    chunks = encode_chunks(docs, tokenizer_path, jobs.WINDOW, jobs.END_ID)
    return pack_chunks(chunks, jobs.WINDOW).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = jobs.read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
