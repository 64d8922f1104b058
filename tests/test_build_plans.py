"""Test that an initial build avoids broadcasts that would collect response bodies or per-movie rows on the driver."""

from cinelake.plans import workflow
from cinelake.sources.tables import load
from tests.support import get_physical_plan


def test_response_bodies_and_movies_are_not_broadcast_despite_small_size_estimates(
    spark, awkward_dir, stored_plans, tmp_path
):
    tables = (
        load(spark, awkward_dir, name)
        for name in ("discover_listings", "detail_responses", "language_names")
    )
    workflow.build_catalog(*tables, str(tmp_path), workflow.BuildSettings(target=None))
    (response_plan,) = (plan for plan in stored_plans if "body_text" in plan)
    assert (
        "SortMergeJoin" in response_plan
        and "LeftOuter, BuildRight" not in response_plan
    )
    assert "Broadcast" not in get_physical_plan(
        workflow.read_built_movies(spark, str(tmp_path))
    )
