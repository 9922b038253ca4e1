"""Tests for the LLM jobs on the sample corpus, and for the pipeline on a corpus with injected defects."""

import hashlib
import zlib
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from ledgerhouse.concurrency import run_concurrently
from ledgerhouse.llm.tokens import Vocabulary
from ledgerhouse.registry import get_package_jobs
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_texts,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.llm.test_passages import brute_force
from tests.llm.test_simhash import fingerprint

FIRST_COLUMNS = {
    "embedding_duplicates": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "url_verdicts": "page_id bigint, host string, path string, rule string, verdict string",
    "length_bucket_batches": "doc_id bigint, token_offset bigint, n_tokens int, token_ids binary, bucket int",
    "quality_rule_verdicts": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    "stratified_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    "repeated_passages": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "curriculum_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "simhash_duplicates": "doc_id bigint, fingerprint string, component_id bigint",
    "quality_grades": "doc_id bigint, expected_grade double, tail_probability double, kept boolean",
}
TABLE_OF_KEY = {"doc_id": "documents", "page_id": "pages", "vec_id": "embeddings"}


@pytest.fixture(scope="module")
def table(data_dirs):
    return lambda name: pd.read_parquet(f"{data_dirs['sample']}/{name}.parquet")


@pytest.fixture(scope="module")
def results(spark, data_dirs):
    """Return each job's schema string and output as a pandas DataFrame, keyed by job name."""

    def run_job(job):
        df = job(spark.newSession(), data_dirs["sample"])
        return ", ".join(map(" ".join, df.dtypes)), df.toArrow().to_pandas()

    return dict(
        zip(
            get_package_jobs("llm"),
            run_concurrently(spark, run_job, get_package_jobs("llm").values()),
        )
    )


@pytest.mark.parametrize("name", get_package_jobs("llm"))
def test_job_has_expected_schema_and_covers_all_input_rows(results, table, name):
    schema, result_pdf = results[name]
    key = result_pdf.columns[0]
    assert schema.startswith(FIRST_COLUMNS[name])
    deduplicated_pdf = (
        result_pdf.query("token_offset == 0")
        if "token_offset" in result_pdf
        else result_pdf
    )
    assert sorted(deduplicated_pdf[key]) == sorted(table(TABLE_OF_KEY[key])[key])


def test_digests_match_brute_force(results, table):
    docs = table("documents").sort_values("doc_id")

    def get_column(job, name):
        return results[job][1].sort_values("doc_id")[name].tolist()

    expected = brute_force(list(zip(docs.doc_id, docs.text)), 400)
    assert get_column("repeated_passages", "kept_sha256") == [
        hashlib.sha256(row[2]).hexdigest() for row in expected
    ]
    assert get_column("repeated_passages", "n_removed") == [
        sum(stop - start for start, stop in row[1]) for row in expected
    ]
    assert get_column("repeated_passages", "n_spans") == [
        len(row[1]) for row in expected
    ]
    assert get_column("stratified_shards", "text_crc32") == [
        zlib.crc32(text.encode()) for text in docs.text
    ]
    assert get_column("curriculum_mix", "size") == [
        len(split_words(text)) for text in docs.text
    ]
    assert get_column("simhash_duplicates", "fingerprint") == [
        f"{fingerprint(text) % 2**64:016x}" for text in docs.text
    ]


def test_reputation_propagates_to_non_seed_hosts(results):
    _, pages = results["url_verdicts"]
    assert not pages.query("trust > 0 and distrust > 0").empty


def test_filters_are_accurate_on_held_out_documents(spark, data_dirs):
    def run_job(name):
        return (
            get_package_jobs("llm")[name](spark.newSession(), data_dirs["large"])
            .toArrow()
            .to_pandas()
            .set_index("doc_id")
        )

    toxicity, grades, rule_verdicts = run_concurrently(
        spark, run_job, ["toxicity_scores", "quality_grades", "quality_rule_verdicts"]
    )
    labels = pd.read_parquet(f"{data_dirs['large']}/labels.parquet").set_index("doc_id")
    labels = labels.join(toxicity).query("held_out")
    long_docs = labels.join(rule_verdicts).query("n_words >= 50")
    for is_flagged, should_flag in [
        (labels.predicted == 1, labels.toxic == 1),
        (~grades.kept[labels.index], labels.quality == 0),
        (~long_docs.kept, long_docs.quality == 0),
    ]:
        assert is_flagged[should_flag].mean() > 0.9
        assert is_flagged[~should_flag].mean() < 0.01


def run_and_record_stages(spark, data_dir, monkeypatch):
    """Run the pipeline and return each stage's input rows (id, text and length), followed by the final output."""
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(session, docs, sf_dir):
            assert (
                docs.dtypes
                == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
            )
            stage_inputs.append(sorted_rows(docs.select("doc_id", "text", "n_chars")))
            return stage(session, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed = corpus_pipeline.run(spark, str(data_dir)).collect()
    return *stage_inputs, packed


def test_each_pipeline_stage_changes_only_targeted_rows(
    spark, frame, tmp_path, monkeypatch
):
    rng = Random(5)
    texts, passage = {
        doc_id: generate_text(rng, 80) for doc_id in range(400)
    }, f"<{generate_text(rng, 90)}>"
    # Append a fictional insult to every fifth document.
    texts |= {doc_id: f"{texts[doc_id]} grubwit" for doc_id in range(0, 400, 5)}
    texts |= {
        401: texts[1],
        402: texts[2].replace(" ", "\n"),
        403: f"{texts[5][:-8]}1{passage}1",
        404: f"2{passage}2",
    }
    rows = [
        (n, text, None, rng.choice(["a", "b", None]), -1)
        for n, text in [*texts.items(), *make_edge_case_texts()]
    ]
    with_conflicting_columns(frame(DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = frame(
        "doc_id bigint, quality int, toxic int",
        [(n, None, int(n % 5 == 0)) for n in range(300)],
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    documents, non_toxic, deduplicated, cleaned, resampled, packed = (
        run_and_record_stages(spark, tmp_path, monkeypatch)
    )
    assert non_toxic == [row for row in documents if "grubwit" not in (row[1] or "")]
    assert {row[0] for row in Counter(non_toxic) - Counter(deduplicated)} == {
        401,
        402,
        9_999,
        10_001,
        10_002,
    }
    assert {row[0] for row in set(deduplicated) - set(cleaned)} == {
        403,
        404,
        10_007,
        10_008,
    }
    assert set(cleaned) - set(deduplicated) == {
        (403, f"{texts[5][:-8]}11", len(texts[5]) - 6),
        (404, "22", 2),
    }
    assert set(resampled) < set(cleaned) and 1 < max(Counter(resampled).values()) <= 3
    vocabulary = Vocabulary.read()
    token_sizes = {rank: len(token) for token, rank in vocabulary.ranks.items()} | {
        vocabulary.end_of_text: 0
    }
    token_ids = np.frombuffer(
        b"".join(row.token_ids for row in packed), vocabulary.id_type
    ).tolist()
    assert sum(map(token_sizes.get, token_ids)) == sum(
        len(row[1].encode()) for row in resampled
    )


def test_pipeline_handles_empty_corpus(spark, frame, tmp_path):
    frame(DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    frame("doc_id bigint, quality int, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_removes_repeated_passages_over_50_words_regardless_of_byte_length(
    spark, frame
):
    over_limit, at_limit = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in (("é", 51), ("b", 50))
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit} four",
        f"five {at_limit} six",
        f"seven {at_limit} eight",
    ]
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)],
    )
    cleaned_df = corpus_pipeline.without_repeated_passages(spark, docs, "").select(
        "doc_id", "text"
    )
    assert sorted_rows(cleaned_df) == list(
        enumerate(["one  two", "three  four", *texts[2:]])
    )


def test_passage_job_reports_repeats_over_50_words_and_removes_only_those_of_at_least_400_bytes(
    spark, frame, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in (("é", 51), ("b", 50))
    )
    texts = [
        f"1 {over_limit} 1",
        f"2 {over_limit} 2",
        f"3 {at_limit} 3",
        f"4 {at_limit} 4",
        None,
        f"5{'x' * 401}5",
    ]
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        get_package_jobs("llm")["repeated_passages"](spark, str(tmp_path))
        .sort("doc_id")
        .collect()
    )
    num_bytes = len(over_limit.encode())
    expected_texts = [*texts[:4], "", "55"]
    assert [row.n_removed for row in rows] == [0, 0, 0, 0, 0, 401]
    assert [row.kept_sha256 for row in rows] == [
        hashlib.sha256(text.encode()).hexdigest() for text in expected_texts
    ]
    assert [row.n_repeated_word_bytes for row in rows] == [
        num_bytes,
        num_bytes,
        0,
        0,
        0,
        0,
    ]
    assert [row.repeated_words for row in rows] == [[(2, 2 + num_bytes)]] * 2 + [[]] * 4
