"""Test the compression codec of the text-heavy movie tables."""

from cinelake.plans.documents import run_load
from cinelake.plans.gold import write_gold
from cinelake.sources.tables import load


def test_gold_movies_and_documents_are_compressed_with_zstandard(
    spark, bare_dir, tmp_path
):
    write_gold(
        spark, bare_dir, f"{tmp_path}/gold", load(spark, bare_dir, "language_names")
    )
    run_load(spark, f"{tmp_path}/gold", f"{tmp_path}/documents")
    for table in ("gold/movies_enriched.parquet", "documents/movies.parquet"):
        assert {file.suffixes[-2] for file in (tmp_path / table).glob("part-*")} == {
            ".zstd"
        }
