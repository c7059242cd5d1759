"""Column expressions shared by the jobs: measures, months, locations, links."""

from quayside.functions.measures import (
    MISSING_TOKENS,
    measure_state,
    parse_decimal_comma,
    strip_space,
)
from quayside.functions.calendar import month_number
from quayside.functions.locations import (
    REGIONS,
    ascii_equals_ignore_case,
    canonical_region,
    canonical_state,
)
