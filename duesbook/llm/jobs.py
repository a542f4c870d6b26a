"""Jobs that run each corpus operator on a full table with production settings.

Tables are stored in one directory as ``<table>.parquet``: ``documents`` (doc_id, text, source),
``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from duesbook.llm import block_max, hnsw, mixing, warc
from duesbook.llm.encoding import encode_chunks
from duesbook.llm.near_duplicates import near_duplicate_groups
from duesbook.llm.packing import pack_chunks
from duesbook.llm.quality import fit_quality, quality_score
from duesbook.llm.sharding import shuffle_table
from duesbook.llm.token_counts import token_count
from duesbook.llm.url_filter import apply_url_rules
from duesbook.operators.skew import HotKeys, skew_join
from duesbook.sources.scratch import materialize, new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
WINDOW = 2048
END_ID = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
LEAST_QUALITY = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 8

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used to evaluate the classifier."""
    return expr("(crc32(string(doc_id)) % 4) <=> 2")


def source_targets(sized: DataFrame) -> DataFrame:
    """Compute each source's target size, assigning ``SOURCE_WEIGHTS`` round-robin."""
    weighted_df = mixing.with_cyclic_weights(mixing.source_sizes(sized), SOURCE_WEIGHTS)
    return materialize(mixing.with_targets(weighted_df))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, find the top 20 other vectors by quantised inner product."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", block_max.quantize("embedding", 64).alias("weights")
    )
    index = block_max.build_block_index(vectors)
    return block_max.search_block_index(index, vectors.filter("vec_id % 20 = 0"), k=20)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find 5 approximate nearest neighbours by cosine similarity (HNSW)."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    index = hnsw.build_graph_index(embeddings)
    return hnsw.search_graph_index(index, embeddings.filter("vec_id % 50 = 0"), k=5)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences and return each one's position and token id checksum."""
    documents = read_corpus(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    chunks = encode_chunks(documents, tokenizer_path, WINDOW, END_ID).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_chunks(chunks, WINDOW)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and read the records back."""
    archive_dir = archive_dir or new_scratch_path(spark)
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.records(warc.scan_archives(spark, archive_dir)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on labels outside the holdout set and score every document."""
    documents = read_corpus(spark, data_dir, "documents")
    model = fit_quality(
        documents, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )
    return documents.select(
        "doc_id",
        is_held_out().alias("held_out"),
        quality_score(spark, model).alias("score"),
    ).withColumn("predicted", (col("score") >= LEAST_QUALITY).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its first slot in the mix."""
    doc_sizes = materialize(
        read_corpus(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            mixing.word_count("text").alias("size"),
            monotonically_increasing_id().alias("entry"),
        )
    )
    targets = source_targets(doc_sizes)
    sample_stats = (
        mixing.mix_sources(doc_sizes, targets)
        .groupBy("entry")
        .agg(expr("sum(length) AS taken"), expr("min(slot) AS first_slot"))
    )
    documents = doc_sizes.join(sample_stats, "entry", "left").select(
        "*", mixing.source_key()
    )
    targets = targets.select(mixing.source_key(), "source_size", "target")
    hot_keys = HotKeys(targets, ["source_key"], weight="source_size")
    return skew_join(
        documents, targets, ["source_key"], spread_by=["entry"], hot=hot_keys
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0) AS taken",
        "source",
        "first_slot",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    num_tokens = token_count("text", tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    num_bytes = expr("bigint(nvl(octet_length(text), 0)) AS n_bytes")
    return (
        read_corpus(spark, data_dir, "documents")
        .select("doc_id", num_bytes, num_tokens.alias("n_tokens"))
        .withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its text size and checksum after the shuffle."""
    return shuffle_table(spark, f"{data_dir}/documents.parquet", SHARDS).selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 1L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to allow or block each page. Pages that match no rule are allowed."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rules_array).toDF("verdict", "host", "path")
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by Jaccard similarity >= 0.75 on 5-word shingles."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
