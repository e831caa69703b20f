"""Queries that run the corpus operators with production parameters on full input tables.

Each query takes ``(spark, data_dir)``. Where an operator returns texts, spans or token ids, its
query returns their counts and checksums, so results are cheap to compare between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from postmill.llm.backoff import score_leave_one_out
from postmill.llm.decontamination import find_contamination
from postmill.llm.inner_products import quantize, top_inner_products
from postmill.llm.language import identify_language, train_filters
from postmill.llm.near_duplicates.join import find_near_duplicates
from postmill.llm.packing import pack_documents
from postmill.llm.pii.detection import find_personal_data, train_detector
from postmill.llm.pii.patterns import BASE_KINDS
from postmill.llm.sharding import shuffle_into_shards
from postmill.llm.substrings import remove_repeated_passages
from postmill.llm.tables import read_corpus_table, read_documents

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    scores = score_leave_one_out(read_documents(spark, data_dir), order=3)
    count_names = ["n_unknown", "n_unigrams", "n_bigrams", "n_trigrams"]
    match_counts = (
        col("n_matched")[order].alias(name) for order, name in enumerate(count_names)
    )
    return scores.select("doc_id", "n_words", "log_score", "perplexity", *match_counts)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    documents = read_documents(spark, data_dir).withColumn("held_out", held_out)
    filters = train_filters(documents.where("NOT held_out"))
    return identify_language(documents, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the rule-based ones."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    documents = read_documents(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_personal_data(documents, train_detector(documents)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th embedding by quantized inner product."""
    vector = quantize(col("embedding"), 256).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 13-gram benchmark overlap: matched words and benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (5-word shingles, similarity >= 0.8)."""
    clusters = find_near_duplicates(read_documents(spark, data_dir))
    return clusters.select("doc_id", "class_id", "n_links")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into eight shards.

    ``law`` is "rows" because shards are balanced by row count, not bytes. Assignment is not
    key-based, so ``grown_shard`` (the document's shard if one more were added) is always null.
    """
    text = coalesce("text", lit(""))
    return shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards=8
    ).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences; return each chunk's token ids and checksum.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR env var.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    chunks = pack_documents(documents, path, END_OF_DOCUMENT_ID, by_word=True)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return training_sequences(read_documents(spark, data_dir)).drop("ids")


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and text checksums."""
    kept_text = trim(regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2(kept_text, 256).alias("kept_sha256")
    )
