"""Group near-duplicate documents into classes and deduplicate to one document per class."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    struct,
)

from postmill.intermediate import Measured, resize_partitions, materialized, measured
from postmill.llm.lookups import lookup_for_texts
from postmill.llm.near_duplicates.chosen_path import ChosenPath, find_candidate_edges
from postmill.llm.near_duplicates.links import find_exact_links
from postmill.llm.near_duplicates.shingles import minhash_sketches
from postmill.llm.rows import (
    text_digest,
    with_document_key,
    sanitize_text,
    eager_shuffle_cleanup,
    unpack_rows,
)
from postmill.llm.words import slice_batches
from postmill.operators.components import connected_components
from postmill.operators.skew import lookup_by_size


def find_near_duplicates(
    documents: DataFrame, n: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Add ``class_id`` and ``n_links`` to (doc_id, text).

    Two rows are linked if their sets of ``n``-word shingles have a Jaccard similarity of at least
    ``search.threshold``. Text is lowercased and split on ASCII whitespace; a text with fewer than
    ``n`` words is a single shingle. Every link is verified on the full shingle sets. A class is a
    connected component of the link graph, identified by its minimum ``doc_id``.

    All rows are preserved. Exact duplicates of a text, including duplicate rows, are linked to each
    other and searched only once. A null or blank text has no links and forms its own class. A null
    id is treated as the maximum long value. Texts are never truncated. Empty input gives an empty
    result. Other columns pass through.
    """
    rows = _with_digests(documents)
    return unpack_rows(
        lookup_by_size(rows, _find_linked_texts(rows, n, search), ["digest"]),
        class_id=coalesce("class_id", "id"),
        n_links=coalesce("n_links", lit(0)),
    )


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Keep exactly one row with the minimum id per ``find_near_duplicates`` class, unchanged."""
    rows = _with_digests(documents)
    classified = lookup_for_texts(
        rows, _find_linked_texts(rows, n, search), ["digest"], "left"
    )
    canonical = classified.where(
        "class_id IS NULL OR (is_first_text AND id = class_id)"
    )
    # Only texts with exact duplicates can repeat their minimum id, so only those rows are shuffled.
    has_duplicates = coalesce("copies", lit(1)) > 1
    deduplicated = (
        canonical.where(has_duplicates).groupBy("digest").agg(first("row").alias("row"))
    )
    return unpack_rows(
        canonical.where(~has_duplicates).select("row").union(deduplicated.select("row"))
    )


def _with_digests(documents: DataFrame) -> DataFrame:
    return with_document_key(documents).select(
        "id", text_digest(sanitize_text("row.text")).alias("digest"), "row"
    )


def _find_linked_texts(rows: DataFrame, n: int, search: ChosenPath) -> Measured:
    """Return (digest, copies, class_id, n_links, is_first_text) for each distinct linked text."""
    has_words = col("text").rlike(r"\S")
    non_blank_rows = rows.select("id", "digest", sanitize_text("row.text")).where(
        has_words
    )
    with eager_shuffle_cleanup(rows.sparkSession):
        texts = _deduplicate_texts(non_blank_rows, n)
        edges = find_candidate_edges(texts.select("node", "sketch"), search)
        members = _fetch_member_texts(
            connected_components(edges.drop("bucket")), texts, non_blank_rows
        )
        links = materialized(find_exact_links(members, edges, n, search.threshold))
        return measured(_assign_duplicate_classes(texts.drop("sketch"), links))


def _deduplicate_texts(non_blank_rows: DataFrame, n: int) -> DataFrame:
    """Deduplicate texts and assign each a ``node`` id. Sketching first avoids shuffling text."""
    sketches = non_blank_rows.mapInArrow(
        partial(_sketch_batches, n=n), "id long, digest binary, sketch binary"
    )
    deduplicated = sketches.groupBy("digest", "sketch").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return materialized(deduplicated.withColumn("node", monotonically_increasing_id()))


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield batch.select(["id", "digest"]).append_column(
            "sketch", minhash_sketches(batch["text"], n)
        )


def _fetch_member_texts(
    groups: DataFrame, texts: DataFrame, non_blank_rows: DataFrame
) -> DataFrame:
    """Fetch each candidate's text from the copy with the minimum id."""
    candidates = groups.withColumnRenamed("component", "group").join(
        texts.drop("sketch"), "node"
    )
    with_text = lookup_for_texts(
        non_blank_rows, measured(candidates), ["digest", "id"], "inner"
    )
    return materialized(with_text.select("group", "node", "copies", "text").distinct())


def _assign_duplicate_classes(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Merge per-tile components into classes. Only texts in multiple tiles require a merge."""
    link_stats = links.groupBy("node").agg(
        F.sum("n_links").alias("partners"),
        F.min("other").alias("root"),
        collect_set("other").alias("roots"),
    )
    node_stats = materialized(resize_partitions(link_stats, links.count()))
    components = connected_components(node_stats.select("root", explode("roots")))
    with_component = lookup_by_size(
        node_stats, measured(components.toDF("root", "component")), ["root"]
    )
    linked = measured(
        texts.join(with_component, "node", "left")
        .withColumn("n_links", coalesce("partners", lit(0)) + col("copies") - 1)
        .withColumn("component", coalesce("component", "root", "node"))
        .where("n_links > 0")
    )
    canonical = linked.df.groupBy("component").agg(
        F.min(struct("id", "digest")).alias("first")
    )
    return lookup_by_size(
        linked.df, measured(resize_partitions(canonical, linked.n_rows)), ["component"]
    ).select(
        "digest",
        "copies",
        col("first.id").alias("class_id"),
        "n_links",
        (col("digest") == col("first.digest")).alias("is_first_text"),
    )
