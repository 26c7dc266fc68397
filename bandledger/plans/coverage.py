"""Provider-reported coverage by state and access technology."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.labels import meets_tier, technology_label
from bandledger.operators.joins import lookup_join
from bandledger.operators.quantiles import group_medians
from bandledger.operators.repeats import count_duplicates
from bandledger.workspace import MaterializedTable, materialize_with_metrics

GROUP_KEYS = ["state_usps", "technology_label"]
DOWNLOAD_COL = "max_advertised_download_speed"
UPLOAD_COL = "max_advertised_upload_speed"

# Offers that match on these columns are the same product sold at different locations.
PRODUCT_KEYS = ["state_usps", "technology", "brand_name", DOWNLOAD_COL, UPLOAD_COL]

ERROR_FLAGS = ("bad_state", "bad_technology", "bad_speed")

TOTAL_LABEL = "(all)"

# Sketch sizes: about 0.8% standard error on distinct counts and 0.2% rank error on quantiles.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 2048


def count_products(availability: DataFrame) -> DataFrame:
    """Count ``offers`` per product. The counts are additive across filings."""
    offers = availability.filter("state_usps IS NOT NULL")
    return offers.groupBy(*PRODUCT_KEYS).agg(F.count("*").alias("offers"))


def summarize_products(products: DataFrame | MaterializedTable) -> DataFrame:
    """Build the coverage summary from :func:`count_products` output with technology labels."""
    return group_medians(
        products,
        GROUP_KEYS,
        medians={
            "median_max_down_mbps": DOWNLOAD_COL,
            "median_max_up_mbps": UPLOAD_COL,
        },
        aggregates=[
            F.sum("offers").alias("locations_served"),
            F.count_distinct("brand_name").alias("unique_providers"),
        ],
        weight="offers",
    )


def with_technology_label(offers: DataFrame) -> DataFrame:
    """Add a ``technology_label`` column derived from the technology code."""
    return offers.withColumn("technology_label", technology_label())


def summarize_coverage(availability: DataFrame) -> DataFrame:
    """Summarize offers, distinct brands and exact median advertised speeds by state and technology.

    ``locations_served`` counts offer rows, not distinct locations. The filings are scanned once
    and pre-aggregated by product before the shuffle; all later steps run on that small table.
    """
    return summarize_products(
        materialize_with_metrics(with_technology_label(count_products(availability)))
    )


def estimate_coverage(availability: DataFrame) -> DataFrame:
    """Estimate distinct locations and median download speed, with totals labeled ``(all)``.

    Each row updates one HLL and one KLL sketch. Totals merge sketches instead of rescanning rows.
    """
    sketches = (
        with_technology_label(availability.filter("state_usps IS NOT NULL"))
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count("*").alias("offers"),
            F.hll_sketch_agg("location_id", DISTINCT_SKETCH_BITS).alias("locations"),
            F.kll_sketch_agg_double(DOWNLOAD_COL, QUANTILE_SKETCH_SIZE).alias("speeds"),
        )
    )
    merged = sketches.cube(*GROUP_KEYS).agg(
        F.sum("offers").alias("offers"),
        F.hll_union_agg("locations").alias("locations"),
        F.kll_merge_agg_double("speeds", QUANTILE_SKETCH_SIZE).alias("speeds"),
    )
    median = F.kll_sketch_get_quantile_double("speeds", F.lit(0.5))
    return merged.fillna(TOTAL_LABEL, GROUP_KEYS).select(
        *GROUP_KEYS,
        "offers",
        F.hll_sketch_estimate("locations").alias("approx_locations"),
        F.when(F.kll_sketch_get_n_double("speeds") > 0, median).alias(
            "approx_median_down_mbps"
        ),
    )


def states_meeting_tier(
    coverage: DataFrame, tier: tuple[float, float] = codes.BROADBAND_MBPS
) -> DataFrame:
    """Count and list the states whose median speeds meet a speed tier, per technology."""
    is_tier_met = meets_tier("median_max_down_mbps", "median_max_up_mbps", tier)
    state_codes = F.sort_array(F.collect_list(F.when(is_tier_met, F.col("state_usps"))))
    return coverage.groupBy("technology_label").agg(
        F.count("*").alias("states_present"),
        F.count_if(is_tier_met).alias("states_meeting"),
        (F.count_if(is_tier_met) / F.count("*")).alias("meeting_share"),
        F.array_join(state_codes, ",").alias("meeting_states"),
    )


def flag_invalid_rows(availability: DataFrame, expected_states: DataFrame) -> DataFrame:
    """Add a boolean column per flag in ``ERROR_FLAGS``. Zero speed is valid and means very slow."""
    state_lookup = materialize_with_metrics(
        expected_states.withColumn("bad_state", F.lit(False))
    )
    return lookup_join(availability, state_lookup, ["state_usps"], "left").withColumns(
        {
            "bad_state": F.col("bad_state").isNull(),
            "bad_technology": technology_label() == codes.OTHER_TECHNOLOGY,
            "bad_speed": F.expr(
                f"({DOWNLOAD_COL} >= 0 AND {UPLOAD_COL} >= 0) IS NOT TRUE"
            ),
        }
    )


def is_invalid_row() -> Column:
    """Return whether a row from :func:`flag_invalid_rows` should be quarantined."""
    return F.expr(" OR ".join(ERROR_FLAGS))


def summarize_filing_quality(flagged_df: DataFrame) -> DataFrame:
    """Count each validation error and quarantined, accepted and duplicate rows per source file."""

    def count_rows_where(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)

    return (
        count_duplicates(flagged_df, ["source_file", *ERROR_FLAGS])
        .groupBy("source_file")
        .agg(
            F.sum("rows").alias("total_rows"),
            *(count_rows_where(F.col(flag), f"{flag}_rows") for flag in ERROR_FLAGS),
            count_rows_where(is_invalid_row(), "quarantined_rows"),
            count_rows_where(~is_invalid_row(), "accepted_rows"),
            F.sum("repeats").alias("repeated_rows"),
        )
    )
