"""Tests for the corpus pipeline, where each stage processes the full output of the previous stage."""

import os
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from homelake.llm import queries, recipe
from homelake.llm.corpus import sample_condition
from homelake.llm.expressions import sampling_hash
from homelake.llm.simhash import find_near_duplicates
from homelake.operators import joins
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_ROWS, as_tuples


def test_pipeline_applies_every_stage(spark, data_dir, tmp_path):
    docs = queries.read_documents(spark, data_dir)
    edits = {"doc_id": -1 - col("doc_id"), "text": concat("text", lit(" edited"))}
    docs.union(docs.where("n_chars > 10000").withColumns(edits)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    data_dir = str(tmp_path)
    pieces = corpus_pipeline.run(spark, data_dir, data_dir)
    stages = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered_df, exact_deduped_df, near_deduped_df, mixed_df = stages
    assert all(
        stage.schema == queries.read_documents(spark, data_dir).schema
        for stage in stages
    )

    assert values(filtered_df, "doc_id") == values(
        queries.quality_verdicts(spark, data_dir).where("kept"), "doc_id"
    )
    assert values(exact_deduped_df, "doc_id") == values(
        filtered_df.groupBy("text").max("doc_id").drop("text")
    )
    assert values(near_deduped_df, "doc_id") == sorted(
        set(values(find_near_duplicates(exact_deduped_df), "component_id"))
    )
    copies = +Counter(
        dict(values(recipe.source_mix(near_deduped_df).ledger(), "doc_id", "copies"))
    )
    assert (
        Counter(values(mixed_df, "doc_id"))
        == Counter(values(pieces.where("start = 0"), "doc_id"))
        == copies
    )
    assert (
        filtered_df.count()
        > exact_deduped_df.count()
        > near_deduped_df.count()
        > len(copies)
        and max(copies.values()) > 1
    )


def test_pipeline_handles_edge_case_rows_with_broadcast_disabled(
    spark, odd_docs, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    assert (
        spark.read.parquet(f"{tmp_path}/stages/source_mixing").columns
        == odd_docs.columns
    )
    packed_counts = Counter(values(pieces.where("start = 0"), "doc_id"))
    assert [
        packed_counts[doc_id] for doc_id in (1, 6, 7, 8, -(2**63), 2**63 - 1)
    ] == [0, 0, 3, 6, 3, 1]


@pytest.mark.parametrize(
    "name, n_rows",
    {"quality_rules": 9, "exact_dedup": 11, "simhash_near_dedup": 10}.items(),
)
def test_filter_stages_handle_edge_case_rows_in_isolation(
    spark, odd_docs, name, n_rows
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "")
    assert filtered_df.dtypes == odd_docs.dtypes and filtered_df.count() == n_rows


def test_mixing_and_packing_handle_edge_case_rows_in_isolation(spark, odd_docs):
    assert set(as_tuples(corpus_pipeline.mix_sources(spark, odd_docs, ""))) <= set(
        EDGE_CASE_ROWS
    )
    assert corpus_pipeline.pack_sequences(spark, odd_docs, "").where(
        "start = 0"
    ).count() == len(EDGE_CASE_ROWS)


def test_empty_input_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "exact_copies",
        "kd_tree_shards",
        "source_mix",
        "quality_verdicts",
        "secret_spans",
    ],
)
def test_sql_only_operators_do_not_use_python_workers(
    spark, data_dir, name, capsys, monkeypatch
):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
    getattr(queries, name)(spark, data_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", capsys.readouterr().out
    )


def test_sample_condition_respects_row_limit(spark):
    df = spark.range(10_000)
    sizes = [
        df.where(sample_condition(df, sampling_hash("id"), limit)).count()
        for limit in (0, 37, 20_000)
    ]
    assert sizes == [0, 37, 10_000]


def test_queries_run_without_package_installed_on_workers(data_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from homelake.llm import queries
from homelake.session import build_session
spark = build_session("local[4]")
for name in ("repaired_chats", "harmonic_packing", "toxicity_scores", "archived_pages", "near_copies"):
    assert getattr(queries, name)(spark, {data_dir!r}).collect()
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
    )
