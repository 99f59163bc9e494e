"""Compare radius searches with all-pairs results from DuckDB, using densely clustered synthetic places."""

import random

import pytest

from stallwatch.analytics import geography
from stallwatch.operators.proximity import sites_within
from stallwatch.queries import sql
from stallwatch.queries.inputs import QueryInputs
from tests.builders import make_document, write_archive
from tests.comparing import assert_results_equal, run_sql

DEGREES_PER_METRE = 1 / 111_195


def create_places_archive(output_dir, offsets: list[tuple[float, float]]) -> str:
    """Write matched places at (north, east) offsets in metres from a fixed origin, assigning IDs in shuffled order."""
    documents = [
        make_document(
            index,
            f"P{index}",
            title="Chicken Rice",
            location={
                "lat": 1.3 + north * DEGREES_PER_METRE,
                "lng": 103.8 + east * DEGREES_PER_METRE,
            },
        )
        for index, (north, east) in enumerate(
            random.Random(0).sample(offsets, len(offsets))
        )
    ]
    return write_archive(output_dir, place_docs=documents)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    rng = random.Random(0)
    offsets = [(rng.gauss(0, 40), rng.gauss(0, 40)) for _ in range(250)]
    offsets += [
        (rng.uniform(-2000, 2000), rng.uniform(-2000, 2000)) for _ in range(400)
    ]
    offsets += [(3000 + 140 * step, 0) for step in range(30)] + [(500, 500)] * 40
    return create_places_archive(tmp_path_factory.mktemp("crowded"), offsets)


def test_competitors_are_exact_with_preaggregated_grid_cells(spark, crowded):
    result_df = geography.competitors(
        QueryInputs(spark, crowded).flagged_places(), crowd=12
    )
    assert_results_equal(
        result_df, run_sql(crowded, sql.statement("nearby_competitors"))
    )


def test_hotspots_are_exact_with_preaggregated_grid_cells(spark, crowded):
    result_df = geography.find_hotspots(
        QueryInputs(spark, crowded).flagged_places(), crowd=12
    )
    assert_results_equal(result_df, run_sql(crowded, sql.statement("place_hotspots")))


def test_near_identical_coordinates_do_not_cause_join_explosion(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    archive = create_places_archive(
        tmp_path,
        [(rng.uniform(0, 3e-4), rng.uniform(0, 3e-4)) for _ in range(200)] + [(10, 0)],
    )
    search_results = []

    def spy_sites_within(*args, **kwargs):
        search_results.append(sites_within(*args, **kwargs))
        return search_results[-1]

    monkeypatch.setattr(geography, "sites_within", spy_sites_within)
    result_df = geography.competitors(QueryInputs(spark, archive).flagged_places())
    assert_results_equal(
        result_df, run_sql(archive, sql.statement("nearby_competitors"))
    )
    assert search_results[0].count() < 5 * 200
