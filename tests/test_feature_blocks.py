"""Tests for reading feature collections by byte range, using synthetic valid and malformed files."""

import io
import json
import random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandledger.errors import MalformedRecordError
from bandledger.sources import feature_blocks
from bandledger.sources.feature_blocks import split_collections
from bandledger.sources.geojson import read_boundaries
from tests.building import box, write_text
from tests.comparing import assert_rows_equal

TEXT_FRAGMENTS = [
    '"',
    "\\",
    "\\\\",
    ",",
    "{",
    "}",
    "[",
    "]",
    "},{",
    "]}",
    '"features":[',
    "é",
    "\n",
    "a",
]
ANY_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


@pytest.fixture
def splitting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    return session


def outlines(count: int, prefix: str = "S") -> list[tuple]:
    rng = random.Random(count)
    names = ("".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(count))
    return [
        (f"{prefix}{n}", name, [[box(n, 1e-7, n + 0.1, 3)]])
        for n, name in enumerate(names)
    ]


def make_feature_collection(rows: list[tuple]) -> dict:
    features = [
        {
            "type": "Feature",
            "properties": {"STUSPS": state, "NAME": name},
            "geometry": {"type": "MultiPolygon", "coordinates": polygons},
        }
        for state, name, polygons in rows
    ]
    nested_collection = {"features": [{"properties": {"STUSPS": "decoy"}}]}
    return {
        "crs": nested_collection,
        "features": features,
        "links": [nested_collection],
        "type": "FeatureCollection",
    }


@settings(max_examples=300, deadline=None)
@given(st.lists(ANY_TEXT, max_size=6), ANY_TEXT, st.integers(1, 60), st.integers(1, 60))
def test_each_feature_is_read_once_for_any_range_size(
    names, title, range_size, block_size
):
    features = [{"name": name, "at": [[1, 2], {name: []}]} for name in names]
    data = json.dumps(
        {"a": title, "features": features, "z": [title, {}]}, ensure_ascii=False
    )
    data, blocks = data.encode(), []
    (header,) = feature_blocks._find_features(io.BytesIO(data), {})
    byte_range = header | {"length": len(data), "inside": False, "depth": 0}
    with patch.object(feature_blocks, "BLOCK_BYTES", block_size):
        for start in range(header["body"], len(data), range_size):
            byte_range |= {"start": start, "size": min(range_size, len(data) - start)}
            blocks += feature_blocks._iter_range_blocks(io.BytesIO(data), byte_range)
            (range_summary,) = feature_blocks._report(io.BytesIO(data), byte_range)
            if byte_range["depth"] + range_summary["lowest"][byte_range["inside"]] < 0:
                break
            byte_range["depth"] += range_summary["change"][byte_range["inside"]]
            byte_range["inside"] ^= range_summary["flips"]
    assert [
        feature for row in blocks for feature in json.loads(f"[{row['json']}]")
    ] == features
    assert blocks[-1]["alone"]


@pytest.mark.parametrize("layout", [{"separators": (",", ":")}, {"indent": 1}])
def test_large_collection_is_read_in_blocks(splitting, tmp_path, layout):
    rows = outlines(200)
    path = tmp_path / "ödd +% name.geojson"
    rows[70] = (
        "LONG",
        "spans several ranges",
        [[box(n, 0, n + 0.5, 1)] for n in range(500)],
    )
    write_text(
        path, json.dumps(make_feature_collection(rows), ensure_ascii=False, **layout)
    )
    assert_rows_equal(read_boundaries(splitting, str(path)), rows)
    blocks_df, files = split_collections(splitting, str(path))
    assert len(files) == 1 and blocks_df.count() > 5


def test_mixed_file_layouts_are_read_without_duplicates(splitting, tmp_path):
    large, small, line_delimited, first, second = map(
        outlines, (90, 2, 80, 70, 60), "ABCDE"
    )
    write_text(
        tmp_path / "large",
        "\N{BYTE ORDER MARK}" + json.dumps(make_feature_collection(large)) + "\r\n",
    )
    write_text(tmp_path / "small", json.dumps(make_feature_collection(small), indent=1))
    write_text(
        tmp_path / "lined",
        "\n".join(map(json.dumps, make_feature_collection(line_delimited)["features"])),
    )
    write_text(
        tmp_path / "two",
        "\n".join(
            json.dumps(make_feature_collection(rows)) for rows in (first, second)
        ),
    )
    assert_rows_equal(
        read_boundaries(splitting, str(tmp_path)),
        large + small + line_delimited + first + second,
    )


def test_malformed_collection_raises(splitting, tmp_path):
    text = json.dumps(make_feature_collection(outlines(100)))
    path = tmp_path / "states.geojson"
    write_text(path, text[: len(text) // 2])
    with pytest.raises(MalformedRecordError, match="states.geojson never end"):
        read_boundaries(splitting, str(path))
    write_text(path, text.replace('"S50"', "S50"))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_boundaries(splitting, str(path)).collect()
