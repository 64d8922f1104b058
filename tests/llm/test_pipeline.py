"""Test the pipeline stages on injected documents and edge-case rows, and every query on an empty corpus."""

import json
from collections import Counter

import pytest

import corpus_pipeline
from cinelake.llm.cli import QUERIES
from cinelake.llm.subwords import Subwords
from cinelake.sources.storage import stage
from cinelake.sources.tables import TableFolder
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_only_columns_replaced,
    make_document,
    apply_random_edits,
    prose,
    table,
    write_corpus,
)
from tests.support import collect_sorted_tuples


def stage_results(spark, docs, corpus_dir):
    results = [docs]
    for name, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], corpus_dir), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_stages_handle_injected_cases_and_preserve_clean_documents(
    spark, corpus_dir, sample_documents
):
    # The insults and the email address are synthetic.
    injected = {
        -1: f"{prose(1, 80)} idiot, worthless clown",
        -2: prose(2, 300),
        -3: prose(2, 300),
        -4: apply_random_edits(prose(2, 300), 2, seed=0).replace("edit", "edit "),
        -5: f"{prose(5, 80)} ann@post.example.org",
        -6: prose(6, 80),
    }
    rows = [tuple(row.values()) for row in sample_documents.values()] + [
        make_document(*row) for row in injected.items()
    ]
    *filtered, mixed, packed = stage_results(
        spark, table(spark, "documents", rows), corpus_dir
    )
    non_toxic, deduplicated, redacted = (
        dict(docs.select("doc_id", "text").collect()) for docs in filtered
    )

    assert injected.keys() - non_toxic.keys() == {-1} and len(non_toxic) > 0.85 * len(
        rows
    )
    assert injected.keys() & deduplicated.keys() == {-4, -5, -6} and len(
        set(deduplicated.values())
    ) == len(deduplicated)
    assert redacted.keys() == deduplicated.keys() and not any(
        "@" in text for text in redacted.values()
    )
    assert (redacted[-5], redacted[-6]) == (f"{prose(5, 80)} [EMAIL]", injected[-6])
    copy_counts = Counter(collect_sorted_tuples(mixed, "doc_id", "text"))
    assert copy_counts.keys() < redacted.items() and max(copy_counts.values()) > 1
    assert collect_sorted_tuples(
        packed.filter("token_start = 0"), "doc_id"
    ) == collect_sorted_tuples(mixed, "doc_id")


def test_all_stages_handle_edge_case_rows(spark, odd_docs, tmp_path):
    labels = [
        (1, 1, 0),
        (1, 0, 0),
        (3, None, None),
        (4, 0, 1),
        (None, 1, 1),
        (99, 1, 0),
        *[(6, 1, 0)] * 9,
    ]
    results = stage_results(
        spark,
        odd_docs,
        write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS, labels=labels),
    )
    assert [docs.count() for docs in results[:3]] == [15, 13, 13]
    assert_only_columns_replaced(results[3])
    assert collect_sorted_tuples(
        results[4].filter("token_start = 0"), "doc_id"
    ) == collect_sorted_tuples(results[3], "doc_id")


def test_interrupted_run_resumes_and_sequences_decode_to_redacted_texts(
    spark, tmp_path, monkeypatch, capsys
):
    def failing_stage(*_):
        raise RuntimeError("stopped")

    # The email address is synthetic.
    texts = [
        f"{prose(0, 40)} ann@post.example.org",
        prose(1, 1500),
        prose(1, 1500),
        None,
    ]
    corpus = write_corpus(
        tmp_path, documents=[make_document(*row) for row in enumerate(texts)]
    )
    stages = corpus_pipeline.STAGES
    workspace = TableFolder(spark, str(tmp_path / "workspace"))
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*stages[:2], *((name, failing_stage) for name, _ in stages[2:])],
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run_in_workspace(spark, corpus, workspace.path)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    corpus_pipeline.main([f"--corpus={corpus}", f"--workspace={workspace.path}"])
    row_counts = {
        name: metrics["rows"]
        for name, metrics in json.loads(capsys.readouterr().out).items()
    }
    assert list(row_counts) == [*dict(stages), "sequences"] and list(
        row_counts.values()
    )[:4] == [4, 3, 3, 3]

    sequences = dict(
        workspace.read("sequences").select("bin_id", "token_ids").collect()
    )
    tokens_by_doc = {}
    for chunk in workspace.read("packing").orderBy("token_start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            sequences[chunk.bin_id][chunk.bin_offset :][: chunk.n_tokens]
        )
    decode = Subwords.load(spark).encoding.value.decode
    decoded = {doc_id: decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()}
    assert decoded == {0: f"{prose(0, 40)} [EMAIL]", 1: texts[1], 3: ""}


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_corpus_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
