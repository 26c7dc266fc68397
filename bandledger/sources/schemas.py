"""Input table schemas and the column aliases used by data publishers."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

# Nested as polygon, ring, vertex, [longitude, latitude]. A polygon's first ring is its exterior.
POLYGONS = ArrayType(ArrayType(ArrayType(ArrayType(DOUBLE))))


@dataclass(frozen=True)
class Table:
    """A table's name and typed columns.

    ``aliases`` maps alternative headers to canonical column names. ``defaults`` holds SQL
    expressions for optional columns, which may reference the file path ``_file``. ``row_number``
    names the column that records file order; CSV files may omit it. ``by_position`` names CSV
    columns positionally, ignoring the header. ``in_pieces`` marks a table with multiple writers,
    each with its own folder.
    """

    name: str
    columns: Mapping[str, DataType]
    aliases: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    row_number: str | None = None
    by_position: tuple[str, ...] = ()
    in_pieces: bool = False

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def only(self, *names: str) -> "Table":
        """Return a copy with only the given columns, so that no others are required."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def standard_names(self, headers: list[str]) -> list[str]:
        """Replace each aliased header with its canonical name, unless that is already present."""
        renamed = (self.aliases.get(header, header) for header in headers)
        return [old if new in headers else new for old, new in zip(headers, renamed)]


AVAILABILITY = Table(
    "availability",
    {
        "location_id": LONG,
        "frn": TEXT,
        "provider_id": LONG,
        "brand_name": TEXT,
        "technology": INT,
        "max_advertised_download_speed": DOUBLE,
        "max_advertised_upload_speed": DOUBLE,
        "low_latency": INT,
        "business_residential_code": TEXT,
        "state_usps": TEXT,
        "block_geoid": TEXT,
        "h3_res8_id": TEXT,
        "source_file": TEXT,
    },
    # Downloads are stored in one folder per state, such as tx_fixed.
    defaults={
        "state_usps": "upper(split_part(split_part(_file, '/', -2), '_', 1))",
        "source_file": "substring_index(_file, '/', -2)",
    },
)

EARLIER_AVAILABILITY = Table(
    "earlier_availability", {**AVAILABILITY.columns, "filing_period": TEXT}
)

# Filing columns required by the coverage summary.
FILED_OFFERS = AVAILABILITY.only(
    "state_usps",
    "technology",
    "brand_name",
    "max_advertised_download_speed",
    "max_advertised_upload_speed",
)

# Matches the release in a path: fixed/2026/3/..., or fixed/2026-07-01_... using its start date.
_RELEASE_PATH = "'/([^/]+)/([0-9]{4})(?:/[Qq]?([1-4])/|-([0-9]{2})-)[^/]+$'"

SPEED_TILES = Table(
    "speed_tiles",
    {
        "quadkey": TEXT,
        "network_type": TEXT,
        "data_year": INT,
        "data_quarter": INT,
        "tile_x": DOUBLE,
        "tile_y": DOUBLE,
        "avg_d_kbps": LONG,
        "avg_u_kbps": LONG,
        "avg_lat_ms": LONG,
        "tests": LONG,
    },
    aliases={"type": "network_type", "year": "data_year", "quarter": "data_quarter"},
    defaults={
        "network_type": f"regexp_extract(_file, {_RELEASE_PATH}, 1)",
        "data_year": f"""coalesce(try_cast(regexp_extract(_file, {_RELEASE_PATH}, 2) AS int),
            raise_error('No network, year and quarter in ' || _file))""",
        "data_quarter": f"""coalesce(try_cast(regexp_extract(_file, {_RELEASE_PATH}, 3) AS int),
            ceil(try_cast(regexp_extract(_file, {_RELEASE_PATH}, 4) AS int) / 3))""",
    },
)

BOUNDARIES = Table(
    "boundaries",
    {"state_usps": TEXT, "state_name": TEXT, "polygons": POLYGONS},
    aliases={"STUSPS": "state_usps", "NAME": "state_name"},
)

PRICE_PLANS = Table(
    "price_plans",
    {
        "plan_id": LONG,
        "sheet": TEXT,
        "technology": TEXT,
        "provider": TEXT,
        "plan_name": TEXT,
        "monthly_price_usd": DOUBLE,
        "advertised_mbps_down": DOUBLE,
        "as_of": TEXT,
        "source_url": TEXT,
        "notes": TEXT,
    },
    aliases={"plan": "plan_name", "source": "source_url"},
    # The two sheets may be separate files, national.csv and provider.csv.
    defaults={
        "sheet": """coalesce(regexp_substr(_file, '(?<=/)(national|provider)(?=[^/]*$)'),
            raise_error('No sheet column in ' || _file))""",
        "notes": "NULL",
    },
    row_number="plan_id",
)

TOP_PROVIDERS = Table(
    "top_providers",
    {
        "entry_id": LONG,
        "state_usps": TEXT,
        "technology": TEXT,
        "provider": TEXT,
        "coverage_pct": DOUBLE,
        "as_of": TEXT,
        "source_url": TEXT,
        "note": TEXT,
    },
    row_number="entry_id",
)

STATE_FIGURES = Table(
    "state_figures",
    {
        "figure_id": LONG,
        "kind": TEXT,
        "source_name": TEXT,
        "state_usps": TEXT,
        "date_text": TEXT,
        "value_text": TEXT,
    },
    row_number="figure_id",
)

VERIFICATION_SHEETS = Table(
    "verification_sheets",
    STATE_FIGURES.only(
        "figure_id", "source_name", "state_usps", "date_text", "value_text"
    ).columns,
    aliases={
        "state": "state_usps",
        "amount": "value_text",
        "ntia_total_deployment_cost": "value_text",
        "date": "date_text",
        "as_of_date": "date_text",
        "ntia_updated_date": "date_text",
    },
    defaults={"source_name": "split_part(_file, '/', -1)"},
    row_number="figure_id",
)

INCOME_SERIES = Table(
    "income_series",
    STATE_FIGURES.only("figure_id", "source_name", "date_text", "value_text").columns,
    defaults={"source_name": "regexp_extract(_file, '([^/]*)[.][^./]*$')"},
    row_number="figure_id",
    by_position=("date_text", "value_text"),
)

AGENCY_OVERVIEWS = Table(
    "agency_overviews",
    {
        "overview_id": LONG,
        "state_usps": TEXT,
        "fiber_locations": LONG,
        "cable_locations": LONG,
        "wireless_locations": LONG,
        "leo_locations": LONG,
        "other_locations": LONG,
    },
    row_number="overview_id",
)

PROJECTS = Table(
    "projects",
    {
        "project_id": TEXT,
        "state_usps": TEXT,
        "project_type": TEXT,
        "bead_support": DOUBLE,
    },
    aliases={"state": "state_usps"},
)

FUNDED_LOCATIONS = Table(
    "funded_locations",
    {"location_id": LONG, "project_id": TEXT, "technology": INT, "state_usps": TEXT},
    aliases={"state": "state_usps"},
)

UNFUNDED_LOCATIONS = Table(
    "unfunded_locations",
    {"location_id": LONG, "classification": INT, "reason": INT, "state_usps": TEXT},
    aliases={"state": "state_usps"},
)

INSTITUTIONS = Table(
    "institutions",
    {
        "institution_id": LONG,
        "entity_name": TEXT,
        "type_code": TEXT,
        "state_usps": TEXT,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
    },
    aliases={"state": "state_usps", "type": "type_code"},
    row_number="institution_id",
)

# Institution columns required by the maps.
INSTITUTION_SITES = INSTITUTIONS.only(
    "institution_id", "type_code", "state_usps", "latitude", "longitude"
)

SAMPLES = Table(
    "samples",
    {
        "sample_id": LONG,
        "ts": DOUBLE,
        "link_label": TEXT,
        "download_mbps": DOUBLE,
        "upload_mbps": DOUBLE,
        "latency_avg_ms": DOUBLE,
        "latency_jitter_ms": DOUBLE,
        "packet_loss_pct": DOUBLE,
    },
    aliases={"label": "link_label", "probe_id": "sample_id"},
    row_number="sample_id",
    in_pieces=True,
)

PROBE_LOG = Table(
    "probe_log",
    {
        "probe_id": LONG,
        "probed_at": TIMESTAMP,
        "link_label": TEXT,
        "down_bytes": LONG,
        "down_seconds": DOUBLE,
        "up_bytes": LONG,
        "up_seconds": DOUBLE,
        "ping_output": TEXT,
    },
    aliases={"label": "link_label"},
)
