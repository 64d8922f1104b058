"""Tests for the corpus operators' CLI."""

from cinelake.llm import cli, queries
from cinelake.sources.tables import TableFolder
from tests.support import collect_sorted_tuples


def test_help_lists_all_queries():
    help_text = cli.build_parser().format_help()
    assert len(cli.QUERIES) == 10 and all(
        query.__name__ in help_text for query in cli.QUERIES
    )


def test_writes_result_to_table_named_after_query(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["license_scan", f"--corpus={corpus_dir}", f"--output={tmp_path}"])
    output_df = TableFolder(spark, str(tmp_path)).read("license_scan")
    assert collect_sorted_tuples(output_df) == collect_sorted_tuples(
        queries.license_scan(spark, corpus_dir)
    )
