import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyplane.sources.outputs import overwrite_table
from tests.llm import texts
from tests.support import read_table_rows


def _write_input_tables(tmp_path, sample_dir, docs: list[dict]) -> str:
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist(docs, schema), tmp_path / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{sample_dir}/{name}"), tmp_path / name)
    return str(tmp_path)


def test_each_stage_removes_expected_content(spark, sample_dir, tmp_path):
    rows = read_table_rows(sample_dir, "documents")
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(sample_dir, "labels") if row["quality"]
    }
    base_texts = [
        row["text"]
        for row in rows
        if row["doc_id"] in high_quality_ids and len(row["text"]) > 3000
    ]
    # Swap letters in sample texts so the synthetic documents do not overlap with the sample.
    a, b, c, d = (
        text.translate(str.maketrans("eatn", "aent")) for text in base_texts[:4]
    )
    passage = " ".join(a.split(" ")[20:90])
    benchmark_text = read_table_rows(sample_dir, "benchmark")[0]["text"]
    spam = d[:200].upper().replace(" ", "!! ") * 8
    injected_texts = [
        a,
        a,
        f"{a} More.",
        f"{b}\n{passage}",
        f"{benchmark_text}\n{c}",
        spam,
    ]
    injected_rows = [
        {"doc_id": n - 10, "text": text, "source": "src1"}
        for n, text in enumerate(injected_texts)
    ]
    injected_rows += [
        {"doc_id": None, "text": text} for text in texts.EDGE_CASE_TEXTS
    ] + [injected_rows[0]]
    input_dir = _write_input_tables(tmp_path, sample_dir, rows + injected_rows)

    docs = texts.with_conflicting_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet")
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = overwrite_table(stage(spark, docs, input_dir), f"{tmp_path}/{name}")
        stage_outputs.append(
            sorted(
                docs.filter("doc_id < 0").selectExpr("doc_id + 10", "text").collect()
            )
        )
        assert docs.drop("copy").dtypes == input_dtypes
    assert [i for i, _ in stage_outputs[0]] == [0, 0, 1, 2, 3, 4]
    assert stage_outputs[1] == [(i, injected_texts[i]) for i in (0, 3, 4)]
    assert stage_outputs[2] == [(0, a), (3, f"{b}\n"), (4, injected_texts[4])]
    assert stage_outputs[3] == [(0, a), (3, f"{b}\n"), (4, c)]
    mixed_rows = docs.collect()
    assert {row.copy for row in mixed_rows} == {
        1,
        2,
    } and texts.conflicting_columns_preserved(mixed_rows)
    assert all(row.n_chars == len(row.text) for row in mixed_rows)


@pytest.mark.parametrize("docs", [[], [{"doc_id": None}] * 2])
def test_corpus_without_words_returns_empty_mix(spark, sample_dir, tmp_path, docs):
    assert (
        corpus_pipeline.run(
            spark, _write_input_tables(tmp_path, sample_dir, docs)
        ).collect()
        == []
    )
