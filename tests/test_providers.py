"""Test provider-level analyses on synthetic offers against hand-computed results."""

import pytest

from bandledger.errors import MissingInputError
from bandledger.jobs import filings, locations
from bandledger.plans.coverage import DOWNLOAD_COL, UPLOAD_COL
from bandledger.sources.schemas import AVAILABILITY, EARLIER_AVAILABILITY
from tests.building import records, write_table
from tests.comparing import assert_rows_equal

OFFER_COLUMNS = (
    f"location_id provider_id technology {DOWNLOAD_COL} {UPLOAD_COL} state_usps"
)

CURRENT_OFFERS = records(
    OFFER_COLUMNS,
    *[(1, 1, 50, 100, 20, "AL")] * 2,
    (1, 1, 40, 300, 30, None),
    (2, 1, 50, 100, 20, "AL"),
    (2, 2, 40, 100, 19.9, "AL"),
    (2, 9, 61, 100, 20, "AL"),
    (3, 1, 50, 900, 900, "NJ"),
    (3, 2, 40, 100, 20, "AL"),
    (4, 2, 40, 100, 20, None),
)
PREVIOUS_OFFERS = records(
    OFFER_COLUMNS,
    (1, 1, 50, 100, None, "AL"),
    (1, 1, 40, 300, 30, "AL"),
    (1, 1, 40, 50, 5, "AL"),
    (2, 2, 40, 100, 20, "AL"),
    (2, 9, 61, 100, 20, "AL"),
    (3, 1, 50, 100, 20, "NJ"),
    (3, 2, 40, 200, 10, "AL"),
    (5, 2, 40, 100, 20, "AL"),
)


@pytest.fixture
def offers(tmp_path) -> str:
    write_table(tmp_path, AVAILABILITY, CURRENT_OFFERS)
    previous_rows = [{**offer, "filing_period": "2025-06"} for offer in PREVIOUS_OFFERS]
    return write_table(tmp_path, EARLIER_AVAILABILITY, previous_rows)


def test_sole_provider_is_counted_once_across_technologies(spark, offers):
    expected = [("AL", 1, 3, 2, 1, 2 / 3 * 100), ("AL", 2, 1, 0, 0, 0.0)]
    assert_rows_equal(locations.sole_provider_exposure(spark, offers), expected)


def test_broadband_threshold_crossings_require_offer_in_both_filings(spark, offers):
    expected = [
        (1, 40, 0, 0, 0, 0, 1, 0, 0),
        (1, 50, 1, 0, 2, 0, 0, 1, 0),
        (2, 40, 1, 1, 0, 2, 0, 1, 1),
    ]
    assert_rows_equal(filings.provider_filing_changes(spark, offers), expected)


def test_period_without_offers_raises(spark, offers):
    filings.provider_filing_changes(spark, offers)
    with pytest.raises(MissingInputError, match="No offer is filed for 2025-07"):
        filings.provider_filing_changes(spark, offers, old_period="2025-07")
