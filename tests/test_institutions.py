import logging
from statistics import fmean

import pytest

from bandledger.jobs import institutions, institutions_sql
from tests.brute_force import find_pairs_within_radius, find_connected_components
from tests.building import read_output_json, read_output_text, write_text
from tests.comparing import assert_rows_equal, run_sql


def test_points_and_summary_from_csv(spark, tmp_path, out, caplog):
    write_text(
        tmp_path / "institutions.csv",
        "type,state,latitude,longitude\n"
        "S,AK,61.21806,-149.90028\ns,TX,0,-97.5\nS,GU,13.4,144.7\n"
        "L,TX,0,0\nL,TX,,-97\n,TX,30,-97\n",
    )
    with caplog.at_level(logging.INFO, "bandledger"):
        institutions.institution_points(spark, str(tmp_path), out)

    points = read_output_text(institutions.points_path(out)).split()
    assert sorted(points) == ['[0.0,-97.5,"s","TX"]', '[61.2181,-149.9003,"S","AK"]']
    (summary,) = read_output_json(institutions.summary_path(out))
    assert summary.pop("type_labels")["S"] == "School"
    assert summary == {
        "total_usable_points": 3,
        "mapped_points": 2,
        "rejected_rows": 3,
        "type_counts": {"School": 2, "s": 1},
        "territories_excluded_from_map": {"GU": 1},
        "states_covered": ["AK", "GU", "TX"],
    }
    for reason in (
        "missing coordinates",
        "placeholder coordinates",
        "missing type",
        "territory",
    ):
        assert f"{reason}': 1" in caplog.text


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_clusters_match_brute_force(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    coords_by_id = {
        row["institution_id"]: (row["latitude"], row["longitude"])
        for row in run_sql(input_dir, institutions_sql.MAPPED_INSTITUTIONS).to_pylist()
    }
    expected = [
        (
            institution_id,
            min(cluster),
            len(cluster),
            *map(fmean, zip(*(coords_by_id[member] for member in cluster))),
        )
        for cluster in find_connected_components(
            coords_by_id, find_pairs_within_radius(coords_by_id, 0.0001)
        )
        for institution_id in cluster
    ]
    assert_rows_equal(institutions.institution_clusters(spark, input_dir), expected)
