"""Default parameters for the current edition of the published figures.

The values are pinned rather than derived from the current date, so rebuilds are reproducible.
Each one can be overridden through a job argument.
"""

from datetime import date

# As-of date of the speed snapshot.
AS_OF = date(2027, 1, 15)

# Freshness window for tile releases, in quarters, including the as-of quarter.
CURRENT_QUARTERS = 6

# The speed trend ends this many quarters before the as-of quarter. Tiles for every network have
# normally been released after this lag.
TREND_LAG_QUARTERS = 2

# Semiannual filing periods, oldest first. The latest is in the ``availability`` table, and the
# others are in ``earlier_availability``.
FILING_PERIODS = ("2024-12", "2025-06", "2025-12")

# Name template for a state's income series and its downloaded file.
INCOME_SERIES = "HHINC-{state}-A"

# LEO satellite brand whose cheapest plan is used to convert subsidy dollars to months of service.
BENCHMARK_BRAND = "Orbelune"
