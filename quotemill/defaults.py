"""Default values for the library's parameters. Callers can override each of them."""

from datetime import date

# The CSI 300 index. Its bars share a table with the stocks, and its dates are the trading calendar.
BENCHMARK = "sh.000300"

# US macro series: 10-year yield, 2-year yield, policy rate, CPI, unemployment rate, CNY per USD.
DEFAULT_MACRO_SERIES = ("DGS10", "DGS2", "FEDFUNDS", "CPIAUCSL", "UNRATE", "DEXCHUS")
LONG_YIELD = "DGS10"
SHORT_YIELD = "DGS2"
POLICY_RATE = "FEDFUNDS"
EXCHANGE_RATE = "DEXCHUS"

# Backfill start dates for an instrument or series that is not stored yet.
BARS_START = date(2010, 1, 1)
MACRO_START = date(2000, 1, 1)

# Maximum number of periods to forward-fill across a gap.
FILL_LIMIT = 2

# An absolute daily return above this threshold is a jump: a split, a bad tick or a rare real move.
JUMP_THRESHOLD = 0.2

# Minimum price increment (tick size).
PRICE_TICK = 0.01

# Maximum number of attempts per download request.
MAX_ATTEMPTS = 3

# Industry screen: "monetary and financial services" (banks), listed for at least ten years.
BANKING_INDUSTRY = "货币金融服务"
MIN_LISTING_YEARS = 10
