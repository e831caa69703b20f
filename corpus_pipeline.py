"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return rows of ``documents``. Each stage's output is written before the next one reads it.

Every stage handles texts of any length without truncation and returns empty output for empty
input. A null in a column other than ``text`` never drops a row. Extra columns, regardless of name,
pass through until the packing stage drops them.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from postmill.folders import Folder
from postmill.llm.decontamination import drop_contaminated
from postmill.llm.language import drop_unidentified, train_filters
from postmill.llm.near_duplicates.join import drop_near_duplicates
from postmill.llm.packing import build_padded_sequences
from postmill.llm.pii.detection import redact_personal_data, train_detector
from postmill.llm.queries import END_OF_DOCUMENT_ID, training_sequences
from postmill.llm.tables import read_corpus_table, read_documents
from postmill.session import build_session, new_work_folder

_log = logging.getLogger("postmill.llm.pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    The language filters are trained on rows with a ``lang`` label; without any, all rows are
    dropped. Rows that tie between languages are kept, and duplicate rows get the same result.
    """
    return drop_unidentified(docs, train_filters(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the lowest ``doc_id``.

    Null ids sort last, and ties are broken by the lowest SHA-256 of the text. Identical rows are
    kept once. Null and empty texts are never treated as duplicates, so they are all kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Null and empty texts are kept, and duplicate rows get the same result. An empty benchmark drops
    nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged. Overlapping spans
    are merged into one placeholder.
    """
    redacted = redact_personal_data(docs, train_detector(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    A null or empty text yields only the end-of-document id. Duplicate rows are each packed.
    """
    return training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the packed chunks.

    Stage outputs are stored in ``work_dir``, by default a new folder in ``spark.checkpoint.dir``.
    Each output is committed atomically, so reusing the folder of an interrupted run resumes from
    the failed stage. Use a different folder for different input.
    """
    work_folder = Folder(spark, work_dir or new_work_folder(spark, "corpus"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_output = work_folder / name
        if not stage_output.exists():
            with work_folder.staging() as staging_folder:
                stage(spark, docs, sf_dir).write.parquet(staging_folder.path)
                staging_folder.rename_to(stage_output)
        docs = spark.read.parquet(stage_output.pattern)
        if _log.isEnabledFor(logging.INFO):
            _log.info("%s left %d rows in %s", name, docs.count(), stage_output.path)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline and write the sequences, padded with the end-of-document id."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the Parquet files of sequences"
    )
    parser.add_argument(
        "--work", help="a folder for the stages' tables; give it again to resume"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    spark = spark or build_session("corpus pipeline")
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} already exists")
    chunks = run(spark, args.data, args.work)
    build_padded_sequences(chunks, END_OF_DOCUMENT_ID).write.parquet(args.output)


if __name__ == "__main__":
    main()
