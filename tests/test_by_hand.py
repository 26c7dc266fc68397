"""Test the analyses against hand-computed results on small tables that cover boundary cases.

All data is synthetic. Each expected row was computed without Spark or SQL.
"""

from datetime import date

import pytest

from bandledger.codes import CABLE, DSL, FIBER, GSO, LEO, NO_LOCATION_DATA
from bandledger.jobs import (
    filings,
    findings,
    institutions,
    locations,
    quality,
    reliability,
    speeds,
    subsidy,
)
from bandledger.plans.coverage import DOWNLOAD_COL, UPLOAD_COL
from bandledger.sources import schemas
from tests.building import box, records, write_table
from tests.comparing import assert_rows_equal

BLOCKS = ("010010001001000", "010010001002000", "010010002001000")
WEST, EAST = "0" * 16, "0" * 11 + "1" * 5
OFFER = f"location_id provider_id technology {DOWNLOAD_COL} {UPLOAD_COL}"

TABLES = [
    (
        schemas.BOUNDARIES,
        "state_usps polygons",
        ("AL", [[box(10, 0, 12, 2)]]),
        ("NJ", [[box(12, 0, 14, 2)]]),
        ("GU", [[box(20, 0, 21, 1)]]),
    ),
    (
        schemas.AVAILABILITY,
        f"{OFFER} brand_name state_usps block_geoid h3_res8_id",
        *[(1, 1, 50, 100, 20, "Acme", "AL", BLOCKS[0], "c1")] * 2,
        (1, 2, 40, 200, 20, "Bell", None, None, "c0"),
        (1, 9, 61, 100, 20, "Orb", "AL", BLOCKS[0], "c1"),
        (2, 2, 50, 100, 19.9, "Bell", "AL", BLOCKS[1], "c1"),
        (2, 3, 10, 50, 20, "Cu", "AL", BLOCKS[1], "c1"),
        (2, 9, 61, 100, 20, "Orb", "AL", BLOCKS[1], "c1"),
        (3, 3, 10, None, 50, "Cu", "AL", BLOCKS[2], None),
        (4, 8, 60, 0, 0, "Geo", "NJ", None, None),
        (5, 3, 10, 25, 3, "Cu", "NJ", "34", "c2"),
    ),
    (
        schemas.EARLIER_AVAILABILITY,
        f"{OFFER} filing_period",
        (1, 1, 50, 100, 20, "2024-12"),
        (3, 3, 10, None, 50, "2024-12"),
        (1, 2, 40, 200, None, "2025-06"),
        (1, 9, 61, 100, 20, "2025-06"),
        (2, 2, 50, 100, 20, "2025-06"),
        (2, 3, 10, 50, 20, "2025-06"),
        (2, 3, 10, 5, 1, "2025-06"),
        *[(2, 9, 61, 100, 20, "2025-06")] * 2,
        (3, 3, 10, None, 50, "2025-06"),
        (4, 8, 60, 0, 0, "2025-06"),
        (6, 3, 10, 1, 1, "2025-06"),
    ),
    (
        schemas.PRICE_PLANS,
        "sheet technology provider monthly_price_usd advertised_mbps_down",
        ("national", "fiber", "N", 50, 500),
        ("national", "leo_satellite", "Orbelune", 100, 200),
        ("national", "dsl", "N", 50, 50),
        ("national", "Cable ", "N", None, None),
        ("provider", CABLE, "Bell", 100, 200),
        ("provider", FIBER, "Acme", 200, 1000),
        ("provider", FIBER, "Acme", None, None),
    ),
    (
        schemas.TOP_PROVIDERS,
        "state_usps technology provider",
        ("AL", FIBER, "Bell"),
        ("AL", CABLE, "Bell"),
        ("AL", CABLE, "Other"),
        ("GU", FIBER, "Acme"),
    ),
    (
        schemas.STATE_FIGURES,
        "kind state_usps date_text value_text",
        ("allocation", "AL", None, "2000"),
        ("allocation", "NJ", None, "100"),
        ("verification", "AL", None, "1000"),
        ("legacy", "AL", None, "1020"),
        ("income", "AL", "2025-01-01", "30000"),
        ("income", "NJ", "2024-01-01", "0"),
    ),
    (
        schemas.PROJECTS,
        "project_id state_usps project_type bead_support",
        ("p1", "AL", "L", 900),
        ("p2", "AL", None, 300),
        ("p3", "NJ", "l", 0),
    ),
    (
        schemas.FUNDED_LOCATIONS,
        "location_id project_id technology state_usps",
        (1, "p1", 50, "AL"),
        (2, "p1", 50, "AL"),
        (None, "p1", 61, "NJ"),
        (2, "p0", 50, "AL"),
        (77, "p3", 10, "NJ"),
    ),
    (
        schemas.AGENCY_OVERVIEWS,
        "state_usps fiber_locations cable_locations wireless_locations leo_locations",
        ("AL", 9, 9, 9, 9),
        ("AL", 1, 0, 3, 0),
    ),
    (
        schemas.UNFUNDED_LOCATIONS,
        "location_id reason state_usps",
        *[(1, 5, "AL"), (5, 7, "NJ")] * 2,
        (2, 5, "AL"),
        (99, 3, "AL"),
        (None, 4, "NJ"),
        (5, 42, "NJ"),
    ),
    (
        schemas.SPEED_TILES,
        "quadkey network_type data_year data_quarter tile_x tile_y avg_d_kbps avg_u_kbps tests",
        (WEST, "fixed", 2025, 4, 11, 1, 50_000, 10_000, 1),
        (WEST, "fixed", 2026, 1, 11, 1, 100_000, 10_000, 1),
        (WEST, "fixed", 2026, 2, 11, 1, 150_000, 10_000, 1),
        (WEST, "fixed", 2026, 3, 11, 1, 75_000, 10_000, 1),
        (EAST, "fixed", 2026, 1, 13, 1, 0, 0, 3),
        (EAST, "fixed", 2026, 2, 13, 1, 40_000, 0, 3),
        (EAST, "fixed", 2026, 3, 13, 1, 40_000, 0, 3),
        ("1", "mobile", 2026, 3, 12, 1, 10_000, 0, 2),
    ),
    (
        schemas.INSTITUTIONS,
        "type_code state_usps latitude longitude",
        ("S", "AL", 1, 11),
        ("L", "AL", 1.2, 11.24),
        ("L", "AL", 11, 1),
        ("L", "AL", 1, -11.1),
        ("S", "AL", 1, 13),
        ("S", "AL", 1, 12),
        ("S", "GU", 0.5, 20.5),
        ("S", "AL", 0, 0),
    ),
    (
        schemas.SAMPLES,
        "link_label ts download_mbps latency_avg_ms",
        ("home", 0, 100, 10),
        ("home", 3599, 50, None),
        ("home", 3600, 30, 20),
        ("home", 3601, None, None),
    ),
]


def make_expected_report(**checks: tuple[int, int]) -> list[tuple]:
    return [
        (name, checked, failed, not failed)
        for name, (checked, failed) in checks.items()
    ]


SERVED = (1, 1, 0, 0, 1, 1.0)
FIBER_ONLY = (1, 0, 1, 0, 1, 0.0)
UNSERVED = (1, 0, 0, 1, 0, 0.0)
BASIC = (1, 0, 1, 0, 0, 0.0)

EXPECTED = {
    locations.location_service_status: [
        (1, "AL", BLOCKS[0], "c0", 4, 2, 200.0, True, "served"),
        (2, "AL", BLOCKS[1], "c1", 3, 2, 100.0, True, "underserved"),
        (3, "AL", BLOCKS[2], None, 1, 1, None, False, "unserved"),
        (4, "NJ", None, None, 1, 0, None, False, "unserved"),
        (5, "NJ", "34", "c2", 1, 1, 25.0, False, "underserved"),
    ],
    locations.coverage_rollup: [
        ("nation", "all", 5, 1, 2, 2, 2, 0.2),
        ("state", "AL", 3, 1, 1, 1, 2, 1 / 3),
        ("state", "NJ", 2, 0, 1, 1, 0, 0.0),
        ("county", "01001", 3, 1, 1, 1, 2, 1 / 3),
        ("tract", "01001000100", 2, 1, 1, 0, 2, 0.5),
        ("tract", "01001000200", *UNSERVED),
        ("block", BLOCKS[0], *SERVED),
        ("block", BLOCKS[1], *FIBER_ONLY),
        ("block", BLOCKS[2], *UNSERVED),
        *((level, "34", *BASIC) for level in ("county", "tract", "block")),
        ("cell", "c0", *SERVED),
        ("cell", "c1", *FIBER_ONLY),
        ("cell", "c2", *BASIC),
    ],
    locations.county_competition: [
        ("01001", 3, 2, 0, 1, 1, 0.5),
        ("34", 1, 1, 0, 0, 0, None),
    ],
    locations.location_cheapest_offer: [
        (1, 40, 2, 100.0, 200.0, 0.5, 2.0),
        (2, 50, 2, 50.0, 100.0, 0.5, 2.0),
        (5, 10, 3, 50.0, 25.0, 2.0, None),
    ],
    locations.broadband_entry_price: [
        ("AL", "ground", 1, 1, 100.0, 4.0),
        ("AL", "satellite only", 1, 1, 100.0, 4.0),
    ],
    locations.top_provider_audit: [
        ("AL", FIBER, "Acme", 1, 100 / 3, "Bell", 1, True),
        ("AL", DSL, "Cu", 2, 200 / 3, None, 0, False),
        ("NJ", DSL, "Cu", 1, 50.0, None, 0, False),
    ],
    locations.award_per_gap_location: [
        ("AL", 1000.0, 3, 2, 500.0, 1.0, 0.5),
        ("NJ", 0.0, 2, 2, 0.0, 0.0, 0.5),
    ],
    locations.funded_already_served: [
        *(
            ("AL", status, 1, 300.0, 1 / 3)
            for status in ("served", "underserved", "not filed")
        ),
        ("NJ", "not filed", 1, 0.0, 1.0),
    ],
    locations.unfunded_claims_check: [
        ("AL", 5, 2, 1, 1, 0, 0, 0.5),
        ("AL", 3, 1, 0, 0, 0, 1, 1.0),
        ("NJ", 7, 1, 0, 1, 0, 0, None),
        ("NJ", 42, 1, 0, 1, 0, 0, None),
    ],
    locations.gap_location_outcomes: [
        (2, "AL", "underserved", "both", "p0", 5),
        (3, "AL", "unserved", "overlooked", None, None),
        (4, "NJ", "unserved", "overlooked", None, None),
        (5, "NJ", "underserved", "excluded", None, 7),
    ],
    filings.filing_changes: [
        (
            1,
            1,
            50,
            "AL",
            "added",
            None,
            None,
            100.0,
            20.0,
            "unserved",
            "served",
            "gained",
        ),
        (
            1,
            2,
            40,
            "AL",
            "faster",
            200.0,
            None,
            200.0,
            20.0,
            "unserved",
            "served",
            "gained",
        ),
        (
            2,
            2,
            50,
            "AL",
            "slower",
            100.0,
            20.0,
            100.0,
            19.9,
            "served",
            "underserved",
            "lost",
        ),
        (
            2,
            3,
            10,
            "AL",
            "revised",
            50.0,
            20.0,
            50.0,
            20.0,
            "served",
            "underserved",
            "lost",
        ),
        (
            5,
            3,
            10,
            "NJ",
            "added",
            None,
            None,
            25.0,
            3.0,
            "not filed",
            "underserved",
            "none",
        ),
        (
            6,
            3,
            10,
            None,
            "withdrawn",
            1.0,
            1.0,
            None,
            None,
            "unserved",
            "not filed",
            "none",
        ),
    ],
    filings.offer_history: [
        (1, 1, 50, "2024-12", "2024-12", 100.0, 20.0, "withdrawn"),
        (1, 1, 50, "2025-12", "2025-12", 100.0, 20.0, None),
        (1, 2, 40, "2025-06", "2025-06", 200.0, None, "speed_change"),
        (1, 2, 40, "2025-12", "2025-12", 200.0, 20.0, None),
        (1, 9, 61, "2025-06", "2025-12", 100.0, 20.0, None),
        (2, 2, 50, "2025-06", "2025-06", 100.0, 20.0, "speed_change"),
        (2, 2, 50, "2025-12", "2025-12", 100.0, 19.9, None),
        (2, 3, 10, "2025-06", "2025-12", 50.0, 20.0, None),
        (2, 9, 61, "2025-06", "2025-12", 100.0, 20.0, None),
        (3, 3, 10, "2024-12", "2025-12", None, 50.0, None),
        (4, 8, 60, "2025-06", "2025-12", 0.0, 0.0, None),
        (5, 3, 10, "2025-12", "2025-12", 25.0, 3.0, None),
        (6, 3, 10, "2025-06", "2025-06", 1.0, 1.0, "withdrawn"),
    ],
    filings.coverage_by_filing: [
        ("AL", "2024-12", 2, 1, 0, 1, 1, 50.0, None),
        ("AL", "2025-06", 3, 1, 0, 2, 1, 100 / 3, -50 / 3),
        ("AL", "2025-12", 3, 1, 1, 1, 2, 100 / 3, 0.0),
        ("NJ", "2025-06", 1, 0, 0, 1, 0, 0.0, None),
        ("NJ", "2025-12", 2, 0, 1, 1, 0, 0.0, 0.0),
    ],
    filings.funded_buildout: [
        ("AL", FIBER, 2, 1, 0, 0, 1, 0.0),
        ("NJ", DSL, 1, 0, 0, 0, 1, 0.0),
    ],
    speeds.speed_trend: [("AL", "fixed", 100.0, 150.0, 75.0, 50.0, -50.0, 1)],
    speeds.same_tile_speed_change: [
        ("AL", "fixed", 2026, 1, 1, 1, 0, 100.0),
        ("AL", "fixed", 2026, 2, 1, 1, 0, 50.0),
        ("AL", "fixed", 2026, 3, 1, 0, 1, -50.0),
        ("NJ", "fixed", 2026, 3, 1, 0, 0, 0.0),
    ],
    findings.speed_threshold: [
        (FIBER, 1, 1, 1.0, "AL"),
        (LEO, 1, 1, 1.0, "AL"),
        (DSL, 2, 0, 0.0, ""),
        (GSO, 1, 0, 0.0, ""),
    ],
    findings.cheaper_alternatives: [("AL", FIBER, 0.5, 1.0, 3, 1.5, True)],
    findings.affordability: [
        ("AL", 1, "fiber", "N", 50.0, 2025, 30_000.0, 2.0),
        ("AL", 2, "leo_satellite", "Orbelune", 100.0, 2025, 30_000.0, 4.0),
        ("AL", 3, "dsl", "N", 50.0, 2025, 30_000.0, 2.0),
        ("NJ", 1, "fiber", "N", 50.0, 2024, 0.0, None),
        ("NJ", 2, "leo_satellite", "Orbelune", 100.0, 2024, 0.0, None),
        ("NJ", 3, "dsl", "N", 50.0, 2024, 0.0, None),
    ],
    findings.metric_spread: [
        (FIBER, 1, 0.5, 0.5, 0.5, "AL", "AL", 1.0),
        (LEO, 1, 1.0, 1.0, 1.0, "AL", "AL", 1.0),
        (DSL, 2, 1.0, 1.5, 2.0, "AL", "NJ", 2.0),
        ("pct_change_vs_original", 2, -100.0, -75.0, -50.0, "NJ", "AL", None),
        ("usd_per_gso_location", 1, 0.0, 0.0, 0.0, "NJ", "NJ", None),
    ],
    findings.subsidy_vs_satellite: [
        ("AL", FIBER, 2, 300.0, 0.5, 1.0, False, 3.0),
        ("NJ", DSL, 1, 0.0, 2.0, None, None, None),
    ],
    findings.advertised_vs_measured: [
        ("AL", FIBER, 100.0, 20.0, 75.0, 10.0, 0.75, 0.5),
        ("AL", LEO, 100.0, 20.0, 75.0, 10.0, 0.75, 0.5),
        ("AL", DSL, 50.0, 35.0, 75.0, 10.0, 1.5, 10 / 35),
        ("NJ", GSO, 0.0, 0.0, 40.0, 0.0, None, None),
        ("NJ", DSL, 25.0, 3.0, 40.0, 0.0, 1.6, 0.0),
    ],
    findings.state_profile: [
        (
            "AL",
            100.0,
            2.0,
            FIBER,
            0.5,
            75.0,
            None,
            1000.0,
            -50.0,
            3,
            100 / 3,
            30_000.0,
            4.0,
        ),
        ("NJ", None, None, DSL, 2.0, 40.0, None, 0.0, -100.0, 1, 0.0, 0.0, None),
    ],
    subsidy.source_agreement: [
        ("granular_fallback", 1, 0, 20.0, "AL"),
        ("legacy_unverified", 1, 1, 2.0, "AL"),
    ],
    subsidy.national_subsidy_mix: [
        (FIBER, 2, 600.0, 50.0, 50.0, 300.0),
        (LEO, 1, 300.0, 25.0, 25.0, 300.0),
        (NO_LOCATION_DATA, 0, 300.0, 0.0, 25.0, None),
        (DSL, 1, 0.0, 25.0, 0.0, 0.0),
    ],
    subsidy.unattributed_exposure: [
        ("L", 1, 900.0, 0, 0.0, 0.0),
        ("(blank)", 1, 300.0, 1, 300.0, 100.0),
        ("l", 1, 0.0, 0, 0.0, None),
    ],
    subsidy.unfunded_reason_groups: [
        ("already served", 3, 37.5, 2),
        ("not a real location", 1, 12.5, 1),
        ("unaffordable", 2, 25.0, 1),
        ("other", 1, 12.5, 1),
    ],
    subsidy.agency_mix_comparison: [
        ("AL", "fiber", 2, 1, 1, 1.0, 0.25, False),
        ("AL", "cable", 0, 0, 0, 0.0, 0.0, False),
        ("AL", "wireless", 0, 3, -3, 0.0, 0.75, False),
        ("AL", "leo", 0, 0, 0, 0.0, 0.0, False),
        ("AL", "other", 0, None, None, 0.0, None, False),
    ],
    institutions.institution_density: [
        (44, 4, "S", 1, 2),
        (44, 4, "L", 1, 2),
        (4, 44, "L", 1, 1),
        (-45, 4, "L", 1, 1),
        (52, 4, "S", 1, 1),
        (48, 4, "S", 1, 1),
    ],
    institutions.institution_state_check: [
        (1, "AL", "AL", "match"),
        (2, "AL", "AL", "match"),
        (3, "AL", None, "swapped"),
        (4, "AL", None, "sign_flipped"),
        (5, "AL", "NJ", "other_state"),
        (6, "AL", None, "outside"),
        (7, "GU", "GU", "match"),
    ],
    reliability.link_hourly_profile: [
        ("home", 0, 2, 0, 75.0, 10.0, 100.0),
        ("home", 1, 2, 1, 30.0, 20.0, 40.0),
    ],
    quality.state_key_gaps: [
        *((layer, "NJ", "missing", 0) for layer in ("verification", "legacy")),
        *((layer, "NJ", "missing", 0) for layer in ("top_providers", "institutions")),
        *(
            (layer, "GU", "unexpected", 1)
            for layer in ("top_providers", "institutions")
        ),
    ],
    quality.check_price_basis: [
        ("local_price", "AL", FIBER, "national", False),
        ("local_price", "AL", CABLE, None, False),
        ("local_price", "NJ", FIBER, None, False),
        ("local_price", "NJ", CABLE, None, False),
        ("national_price", "AL", LEO, "national", True),
        ("national_price", "NJ", GSO, None, False),
        ("fallback_price", "AL", DSL, "national", True),
        ("fallback_price", "NJ", DSL, "national", True),
        ("known_slug", "1", "fiber", None, True),
        ("known_slug", "2", "leo_satellite", None, True),
        ("known_slug", "3", "dsl", None, True),
        ("known_slug", "4", "Cable ", None, False),
    ],
    quality.check_market_tables: make_expected_report(
        known_state=(5, 0),
        known_label=(5, 0),
        count_not_negative=(5, 0),
        unique_key=(5, 0),
        all_states=(2, 0),
        both_satellites=(2, 2),
        cost_not_negative=(4, 0),
        leo_cost_constant=(1, 0),
    ),
    quality.check_price_inputs: make_expected_report(
        one_top_provider=(6, 5),
        known_top_key=(4, 1),
        top_has_price_row=(4, 2),
        blank_price_has_note=(1, 1),
        plausible_price=(2, 0),
        one_price_row=(2, 1),
    ),
    quality.check_state_layers: [
        ("award_cut", 2, 0, False),
        *make_expected_report(
            speed_all_states=(2, 0), award_all_states=(2, 0), income_all_states=(2, 0)
        ),
        *make_expected_report(
            known_network=(2, 0), speed_positive=(2, 1), award_positive=(2, 1)
        ),
        *make_expected_report(
            award_verified=(2, 1), income_plausible=(2, 1), income_one_year=(2, 1)
        ),
    ],
    quality.check_subsidy_keys: make_expected_report(
        project_id_unique=(3, 0),
        project_has_location=(3, 1),
        location_id_present=(5, 1),
        location_has_project=(5, 1),
        state_agrees=(4, 1),
        location_in_one_project=(3, 1),
        funded_not_excluded=(3, 2),
        location_is_filed=(3, 1),
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tiny")
    for table, columns, *rows in TABLES:
        write_table(data_dir, table, records(columns, *rows))
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, tiny_dir, job):
    assert_rows_equal(job(spark, tiny_dir), EXPECTED[job])


def test_calendar_spans_year_boundary_and_flags_latest_quarter(spark, tiny_dir):
    calendar_df = speeds.tile_slice_calendar(spark, tiny_dir)
    q1_dates = (date(2026, 1, 1), date(2025, 10, 1))
    q3_dates = (date(2026, 7, 1), date(2026, 4, 1))
    assert calendar_df.count() == 12
    assert_rows_equal(
        calendar_df.filter("is_latest OR period_name = '2026-Q1'"),
        [
            ("fixed", 2026, 1, "2026-Q1", *q1_dates, 2, 4, False),
            ("mobile", 2026, 1, "2026-Q1", *q1_dates, 0, 0, False),
            ("fixed", 2026, 3, "2026-Q3", *q3_dates, 2, 4, True),
            ("mobile", 2026, 3, "2026-Q3", *q3_dates, 1, 2, True),
        ],
    )


def test_speed_map_pyramid_weights_tiles_by_test_count(spark, tiny_dir):
    q3_df = speeds.speed_map_pyramid(spark, tiny_dir).filter("data_quarter = 3")
    assert_rows_equal(
        q3_df.drop("data_year", "data_quarter"),
        [
            *((zoom, "0" * zoom, 4, 0, 48.75, None) for zoom in (6, 9)),
            (12, WEST[:12], 1, 0, 75.0, None),
            (12, EAST[:12], 3, 0, 40.0, None),
            *((zoom, "1", 0, 2, None, 10.0) for zoom in (6, 9, 12)),
        ],
    )
