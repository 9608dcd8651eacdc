"""Test the built-in corpus jobs and the pipeline. The injected toxic text and PII are synthetic."""

import hashlib
import struct
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.llm.test_pii import reference_spans
from tests.llm.test_repeated_passages import reference_remove_repeats
from tests.support import create_df, collect_rows
from tideledger.llm import queries, queries_sql
from tideledger.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from tideledger.llm.tokenization import read_tokenizer
from tideledger.workspace import materialize


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def collect_by_id(df):
    return df.orderBy("doc_id").collect()


def run_reference_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{DOCUMENTS.path(data_dir)}'"
        )
        return connection.sql(sql).order("doc_id").fetchall()


def write_corpus(spark, folder, **rows_by_dataset):
    for dataset in (DOCUMENTS, LABELS, BENCHMARK):
        create_df(
            spark, dataset.columns, rows_by_dataset.get(dataset.name, [])
        ).write.parquet(dataset.path(str(folder)))
    return str(folder)


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return collect_by_id(DOCUMENTS.read(spark, sample_dir))


def test_token_digests_match_reference(spark, sample_dir, docs):
    reference_tokenizer = Tokenizer.from_str(read_tokenizer())
    offset = 0
    round_trip_rows, index_rows = (
        collect_by_id(job(spark, sample_dir))
        for job in (queries.bpe_round_trip, queries.packed_token_index)
    )
    for doc, round_trip_row, index_row in zip(
        docs, round_trip_rows, index_rows, strict=True
    ):
        ids = reference_tokenizer.encode(doc.text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        assert round_trip_row == (
            doc.doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(decoded),
        )
        assert index_row == (
            doc.doc_id,
            offset,
            len(ids) + 1,
            zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 2)),
        )
        offset += len(ids) + 1


def test_span_digests_match_reference(spark, sample_dir, docs):
    for doc, row in zip(
        docs, collect_by_id(queries.personal_data_spans(spark, sample_dir)), strict=True
    ):
        spans = reference_spans(doc.text)
        assert row.base_sha256 == sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
    expected = [
        (
            doc_id,
            len(doc.text.encode()),
            len(doc.text.encode()) - len(deduplicated),
            len(removed_spans),
            sha256(deduplicated),
        )
        for doc, (doc_id, removed_spans, deduplicated) in zip(
            docs, reference_remove_repeats([doc[:2] for doc in docs], 50)
        )
    ]
    assert (
        collect_by_id(queries.repeated_passage_removals(spark, sample_dir)) == expected
    )


def test_near_duplicate_groups_and_word_frequencies_match_reference_sql(
    spark, sample_dir
):
    groups = collect_by_id(queries.near_duplicate_components(spark, sample_dir))
    assert groups == run_reference_sql(
        queries_sql.NEAR_DUPLICATE_COMPONENTS, sample_dir
    )
    scores = collect_by_id(queries.language_model_scores(spark, sample_dir))
    for row, expected in zip(
        scores,
        run_reference_sql(queries_sql.WORD_FREQUENCY_SCORES, sample_dir),
        strict=True,
    ):
        assert row[:6] == pytest.approx(expected)
    beats_baseline = [row.score > row.base_score for row in scores if row.held_out]
    assert sum(beats_baseline) > 0.95 * len(beats_baseline)


def test_held_out_accuracy_and_exact_match_leaks(spark, sample_dir, docs):
    language_predictions = queries.predicted_languages(spark, sample_dir).join(
        DOCUMENTS.read(spark, sample_dir), "doc_id"
    )
    assert (
        language_predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
    toxicity_predictions = queries.toxicity_scores(spark, sample_dir).join(
        LABELS.read(spark, sample_dir), "doc_id"
    )
    assert (
        toxicity_predictions.filter("held_out")
        .selectExpr("avg(int(toxic = predicted))")
        .first()[0]
        > 0.95
    )
    items = [item.text for item in BENCHMARK.read(spark, sample_dir).collect()]
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.3 * len(exact_match_ids)
    )


def test_each_stage_changes_only_targeted_rows(spark, tmp_path):
    item = random_text("item", 30)
    duplicate_text = random_text("twin", 200)
    texts = [f"{random_text(i, 40)} you stupid worthless idiot" for i in range(10)]
    texts += [
        duplicate_text,
        f"{duplicate_text} more",
        duplicate_text.upper(),
        f"{random_text(13, 50)} {item}",
        "mail someone@example.org now",
    ]
    texts += [random_text(i, 40) for i in range(15, 80)]
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in with_edge_case_rows(enumerate(texts))
    ]
    data_dir = write_corpus(
        spark, tmp_path, benchmark=[(1, item)], labels=[(0, 1, 1), (20, None, 0)]
    )

    docs_df, changes = documents(spark, rows, DOCUMENTS.columns), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs_df = collect_rows(
            docs_df, *DOCUMENTS.schema.names
        ), materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == DOCUMENTS.read(spark, data_dir).dtypes
        changes.append(
            (
                sorted(row[0] for row in input_rows - collect_rows(docs_df)),
                list(collect_rows(docs_df) - input_rows),
            )
        )
    redacted_row = (14, "mail [EMAIL] now", None, "web", 16)
    assert changes == [
        (list(range(10)), []),
        ([11, 12, 9_004], []),
        ([13], []),
        ([14], [redacted_row]),
    ]
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert len(encoded_rows) == len(rows) - 14
    assert {row.decoded for row in encoded_rows if row.doc_id == 14} == {
        "mail</w> [</w> email</w> ]</w> now</w>"
    }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
