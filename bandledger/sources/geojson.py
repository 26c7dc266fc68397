"""Read newline-delimited GeoJSON or feature collections, regardless of file extension."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from bandledger.functions.labels import not_in
from bandledger.sources.feature_blocks import PADDING, split_collections
from bandledger.sources.schemas import BOUNDARIES, POLYGONS, TEXT, Table

log = logging.getLogger(__name__)

GEOMETRY_COLS = ("geometry_type", "coordinates_json", "polygons")

_FAILFAST_OPTIONS = {"mode": "FAILFAST"}


def read_features(spark: SparkSession, path: str, properties: Table) -> DataFrame:
    """Read one row per feature, with its typed properties and the ``GEOMETRY_COLS`` columns.

    ``polygons`` holds a MultiPolygon as is, a Polygon as a one-element array, and otherwise null.
    """
    properties_schema = properties.schema
    for alias, name in properties.aliases.items():
        if name in properties.columns:
            properties_schema.add(alias, properties.columns[name])
    # Coordinates nest differently per geometry type, so they are read as strings first.
    geometry_schema = StructType().add("type", TEXT).add("coordinates", TEXT)
    feature_schema = (
        StructType()
        .add("properties", properties_schema)
        .add("geometry", geometry_schema)
    )
    document_schema = StructType(
        [*feature_schema, StructField("features", ArrayType(feature_schema))]
    )

    # Wrap in an array so trailing content after the first value fails instead of being ignored.
    json_array = F.concat(F.lit("["), "json", F.lit("]"))
    features_df = (
        _read_documents(spark, path)
        .select(
            F.inline(
                F.from_json(json_array, ArrayType(document_schema), _FAILFAST_OPTIONS)
            )
        )
        .selectExpr("inline(coalesce(features, array(struct(properties, geometry))))")
    )
    coordinates = F.expr(
        "CASE geometry.type WHEN 'MultiPolygon' THEN geometry.coordinates"
        " WHEN 'Polygon' THEN concat('[', geometry.coordinates, ']') END"
    )

    def coalesce_aliases(name: str):
        keys = [
            name,
            *(alias for alias, target in properties.aliases.items() if target == name),
        ]
        return F.coalesce(*(F.col("properties")[key] for key in keys))

    geometry_exprs = [
        "geometry.type",
        "geometry.coordinates",
        F.from_json(coordinates, POLYGONS, _FAILFAST_OPTIONS),
    ]
    flattened_df = features_df.select(
        *map(coalesce_aliases, properties.columns), *geometry_exprs
    )
    return flattened_df.toDF(*properties.columns, *GEOMETRY_COLS)


def read_boundaries(
    spark: SparkSession,
    path: str,
    allow: Sequence[str] | None = None,
    deny: Sequence[str] = (),
) -> DataFrame:
    """Read state boundaries with their code and name, filtered by optional allow and deny lists.

    Non-polygon features, such as points, are dropped with a warning.
    """
    boundaries_df = read_features(
        spark, path, BOUNDARIES.only("state_usps", "state_name")
    )
    if allow is not None:
        boundaries_df = boundaries_df.filter(F.col("state_usps").isin(*allow))
    if deny:
        boundaries_df = boundaries_df.filter(not_in("state_usps", deny))
    if non_polygon_count := boundaries_df.filter("polygons IS NULL").count():
        log.warning(
            "%d features of %s are not polygons and are left out",
            non_polygon_count,
            path,
        )
    return boundaries_df.filter("polygons IS NOT NULL").select(*BOUNDARIES.columns)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read large collections in blocks, newline-delimited files by line, and other files whole."""
    blocks_df, split_uris = split_collections(spark, path)
    text = F.btrim("value", F.lit(PADDING)).alias("json")
    file_path = F.col("_metadata.file_path")
    lines_df = (
        spark.read.text(path).filter(~file_path.isin(split_uris)).filter(text != "")
    )
    fragments_df = lines_df.filter(~(text.startswith("{") & text.endswith("}")))
    multiline_uris = [
        uri for (uri,) in fragments_df.select(file_path).distinct().collect()
    ]
    multiline_df = spark.read.text(path, wholetext=True).filter(
        file_path.isin(multiline_uris)
    )
    unsplit_df = (
        lines_df.filter(~file_path.isin(multiline_uris))
        .select(text)
        .union(multiline_df.select(text))
    )
    return unsplit_df.union(blocks_df) if split_uris else unsplit_df
