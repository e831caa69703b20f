"""Tests for the pipeline stages on a corpus with injected cases. The email address is synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline


@pytest.fixture(scope="module")
def ordinary(small_data):
    return pq.read_table(f"{small_data}/documents.parquet")


def write_tables(data_dir, documents, benchmark_texts):
    pq.write_table(documents, data_dir / "documents.parquet")
    benchmark = pa.table(
        {"item_id": range(len(benchmark_texts)), "text": benchmark_texts}
    )
    pq.write_table(benchmark, data_dir / "benchmark.parquet")


def test_each_stage_removes_targeted_cases_and_preserves_clean_documents(
    spark, ordinary, tmp_path
):
    english_texts = (row["text"] for row in ordinary.to_pylist() if row["lang"] == "en")
    words = list(
        dict.fromkeys(
            w for text in english_texts for w in text.lower().split() if w.isalpha()
        )
    )
    clean_text, contaminated_text, pii_prefix = (
        " ".join(words[n : n + 200]) for n in (0, 200, 400)
    )
    cases = [
        (1000, clean_text),
        (1001, None),
        (1002, "1234 ..."),
        (1003, "Γειά σου κόσμε"),
    ]
    cases += [
        (1000, clean_text),
        (1004, clean_text),
        (1005, f"{clean_text} the end"),
        (1006, contaminated_text),
    ]
    cases += [(1007, f"{pii_prefix} ann@example.com"), (None, " ".join(words[600:700]))]
    cases_table = pa.Table.from_pylist(
        [{"doc_id": n, "text": t} for n, t in cases], ordinary.schema
    )
    table = pa.concat_tables([ordinary, cases_table])
    table = table.append_column("score", table["doc_id"])
    write_tables(tmp_path, table, [" ".join(words[250:270])])

    docs, remaining_ids = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == table.column_names
        stage_input = {row.doc_id: row for row in docs.collect()}
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        remaining_ids.append(
            sorted(row.doc_id for row in docs.where("doc_id >= 1000").collect())
        )

    assert remaining_ids[:3] == [
        [1000, 1000, 1004, 1005, 1006, 1007],
        [1000, 1006, 1007],
        [1000, 1007],
    ]
    assert (stage_input[1000].text, stage_input[1000].score) == (clean_text, 1000)
    assert (stage_input[1007].text, stage_input[1007].n_chars) == (
        f"{pii_prefix} <EMAIL>",
        len(pii_prefix) + 8,
    )
    assert Counter(row.doc_id for row in docs.where("start = 0").collect()) == Counter(
        list(stage_input)
    )
    assert None in stage_input


def test_empty_input_produces_no_sequences(spark, ordinary, tmp_path):
    write_tables(tmp_path, ordinary[:0], ["an item"])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_interrupted_run_resumes_from_failed_stage(
    spark, ordinary, tmp_path, monkeypatch
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.where("doc_id <> 0")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.where(
            f"assert_true({calls.count('second')} > 1 OR doc_id < 2) IS NULL"
        )

    stages = [
        ("first", first_stage),
        ("second", second_stage),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    write_tables(tmp_path, ordinary.sort_by("doc_id")[:3], ["an item"])
    argv = [str(tmp_path), str(tmp_path / "out"), "--work", str(tmp_path / "work")]
    with pytest.raises(PySparkException, match="is not true"):
        corpus_pipeline.main(argv, spark)
    corpus_pipeline.main(argv, spark)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv[:2], spark)

    assert calls == ["first", "second", "second"]
    sequences = spark.read.parquet(str(tmp_path / "out")).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {1, 2}
    assert {len(row.ids) for row in sequences} == {4 * 4096}
