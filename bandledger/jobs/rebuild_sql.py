"""DuckDB SQL equivalent of the full rebuild manifest."""

from bandledger.jobs import (
    institutions_sql,
    market_sql,
    reliability_sql,
    site_sql,
    speeds_sql,
    subsidy_sql,
)
from bandledger.jobs.common_sql import union_all


def _manifest_entry_query(
    output_name: str, table: str, states: str = "count(DISTINCT state_usps)"
) -> str:
    return f"""SELECT '{output_name}' AS output_name, count(*) AS row_count, {states} AS state_count
        FROM ({table})"""


MANIFEST = union_all(
    _manifest_entry_query("coverage_summary", market_sql.COVERAGE_SUMMARY),
    _manifest_entry_query("cost_comparison", market_sql.COST_COMPARISON),
    _manifest_entry_query("measured_speeds", speeds_sql.MEASURED_SPEEDS),
    _manifest_entry_query("speed_history", speeds_sql.SPEED_HISTORY),
    _manifest_entry_query("state_income", market_sql.STATE_INCOME),
    _manifest_entry_query("subsidy_by_technology", subsidy_sql.SUBSIDY_BY_TECHNOLOGY),
    _manifest_entry_query("provisional_awards", subsidy_sql.PROVISIONAL_AWARDS),
    _manifest_entry_query("award_comparison", subsidy_sql.AWARD_COMPARISON),
    _manifest_entry_query("subsidy_reconciliation", subsidy_sql.SUBSIDY_RECONCILIATION),
    _manifest_entry_query(
        "unfunded_by_state_reason", subsidy_sql.UNFUNDED_BY_STATE_REASON
    ),
    _manifest_entry_query(
        "unfunded_national", subsidy_sql.UNFUNDED_NATIONAL, states="NULL"
    ),
    _manifest_entry_query("institution_points", institutions_sql.INSTITUTION_POINTS),
    _manifest_entry_query("state_map", site_sql.STATE_MAP),
    _manifest_entry_query(
        "reliability_summary", reliability_sql.RELIABILITY_SUMMARY, states="NULL"
    ),
)
