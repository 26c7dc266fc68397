"""Reference codes and labels for the broadband filings and the subsidy programme."""

# Access technology labels, as published.
DSL = "DSL (Copper)"
CABLE = "Cable"
FIBER = "Fiber"
GSO = "GSO Satellite"
LEO = "LEO Satellite"
UNLICENSED_WIRELESS = "Unlicensed Fixed Wireless"
LICENSED_WIRELESS = "Licensed Fixed Wireless"
LBR_WIRELESS = "LBR Fixed Wireless"
OTHER_TECHNOLOGY = "Other"
NO_LOCATION_DATA = "Unknown (no location data)"

# Technology code in a filing -> label.
TECHNOLOGY_LABELS = {
    10: DSL,
    40: CABLE,
    50: FIBER,
    60: GSO,
    61: LEO,
    70: UNLICENSED_WIRELESS,
    71: LICENSED_WIRELESS,
    72: LBR_WIRELESS,
}
TECHNOLOGY_CODES = {label: code for code, label in TECHNOLOGY_LABELS.items()}

# Technology slug in the national price list -> label.
PLAN_SLUGS = {
    "dsl": DSL,
    "cable": CABLE,
    "fiber": FIBER,
    "gso_satellite": GSO,
    "leo_satellite": LEO,
    "unlicensed_fixed_wireless": UNLICENSED_WIRELESS,
    "licensed_fixed_wireless": LICENSED_WIRELESS,
}

# Slugs intentionally included in the national price list that match no filing technology.
UNMAPPED_SLUGS = ("direct_to_cell",)

# Technology code -> the agency's reporting group for location counts.
AGENCY_GROUPS = {
    40: "cable",
    50: "fiber",
    61: "leo",
    70: "wireless",
    71: "wireless",
    72: "wireless",
}
OTHER_AGENCY_GROUP = "other"

WIRED = (DSL, CABLE, FIBER)
SATELLITE = (GSO, LEO)

# Speed tiers as (download, upload) in Mbps; both bounds are inclusive.
BROADBAND_MBPS = (100, 20)
BASIC_MBPS = (25, 3)

# Network types for which speed-test tiles are released.
FIXED = "fixed"
MOBILE = "mobile"
NETWORKS = (FIXED, MOBILE)

# Territories have boundary geometries but are excluded from the published state layers.
TERRITORIES = ("AS", "GU", "MP", "PR", "VI")

# Territories not supported by the point map's projection.
UNMAPPABLE_TERRITORIES = ("AS", "GU")

# Official reason code for leaving an eligible location unfunded -> label.
REASON_LABELS = {
    1: "no connection warranted",
    2: "no service needed",
    3: "removed from the location register",
    4: "served by another program",
    5: "served privately",
    6: "connectable on request",
    7: "unaffordable to serve",
}
UNKNOWN_REASON = "Unrecognized code"
REMOVED_FROM_REGISTER = 3
SERVED_PRIVATELY = 5

# Reason code -> summary category.
REASON_GROUPS = {
    3: "not a real location",
    4: "already served",
    5: "already served",
    7: "unaffordable",
}
OTHER_REASON_GROUP = "other"

# Community institution type code -> label.
INSTITUTION_TYPES = {
    "S": "School",
    "L": "Library",
    "H": "Health clinic",
    "F": "Public safety (fire/police)",
    "P": "Public housing",
    "G": "Government building",
    "C": "Community support org",
}

# Sources of a state's award amount, most trusted first.
VERIFIED_AWARD = "ntia_pdf"
PROJECT_TOTAL_AWARD = "granular_fallback"
LEGACY_AWARD = "legacy_unverified"

# Placeholder used in verification sheets when the amount could not be found.
UNKNOWN_AMOUNT = "?"
