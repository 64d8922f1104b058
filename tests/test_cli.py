import pytest

from cinelake.cli import build_parser
from cinelake.sources.tables import TableFolder
from tests.support import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that uses the test Spark session and resolves relative folders against ``tmp_path``."""

    def run_command(*argv, **folders):
        options = [f"--{name}={tmp_path / folder}" for name, folder in folders.items()]
        args = build_parser().parse_args([*argv, *options])
        args.action(spark, args)

    return run_command


def test_commands_run_end_to_end_from_crawl_logs_to_query_results(
    spark, run, tiny_catalog_dir, tmp_path, capsys
):
    run("extract", "--target=100", inputs=tiny_catalog_dir, landing="landing")
    run("clean", landing="landing", output="silver")
    run(
        "enrich",
        "--estimate-volumes",
        inputs=tiny_catalog_dir,
        silver="silver",
        output="gold",
    )
    run("load", gold="gold", output="documents")
    run("query", "serving.top_companies", tables="silver", output="direct")

    lake = TableFolder(spark, str(tmp_path))
    serving_rows = collect_sorted_tuples(
        lake.subfolder("documents/answers").read("top_companies")
    )
    assert len(serving_rows) == 5 and serving_rows == collect_sorted_tuples(
        lake.subfolder("direct").read("top_companies")
    )
    assert serving_rows[0][1] in capsys.readouterr().out


def test_every_model_trains_from_gold_and_overwrites_previous_output(
    spark, run, bare_dir, tmp_path
):
    run("rebuild", inputs=bare_dir, workspace="lake")
    for target in ("engagement", "engagement", "genres", "revenue-tiers"):
        run("train", target, gold="lake/gold", output=target)
        predictions = TableFolder(spark, str(tmp_path / target)).read("predictions")
        assert collect_sorted_tuples(predictions, "id") == [(2,)] * (
            3 if target == "engagement" else 1
        )
        assert (tmp_path / target / "featurizer").is_dir()


@pytest.mark.parametrize(
    "name", ["serving.nothing", "nothing.top_companies", "top_companies"]
)
def test_unknown_query_exits_with_usage_error(name, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", name, "--tables=anywhere"])
    assert "has no query" in capsys.readouterr().err
