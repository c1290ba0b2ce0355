"""Report constants shared by every module.

These are the business rules of the reports: the segment lists, the country
and age buckets, the trailing windows and the labels of total rows.
"""

from __future__ import annotations

import datetime as _dt

# Default report day. Reports cover the days before it, never the day itself.
DEFAULT_AS_OF = _dt.date(2025, 10, 15)

# Trailing windows, in days before as_of: the segment report looks back nine
# days, the age-cohort report seven.
SEGMENT_WINDOW_DAYS = 9
COHORT_WINDOW_DAYS = 7

# Default report segments: these countries crossed with these platforms.
REPORT_COUNTRIES = ("US", "GB", "CA", "IN")
REPORT_PLATFORMS = ("Desktop", "Mobile")

# Country bucket of the cohort report: the four report countries keep their
# code, everything else (NULL included) becomes this label.
OTHER_COUNTRY = "Other"

# Age buckets of the cohort report, by days since subscription: below the
# first edge, up to the second edge minus one, and the rest (NULL included).
AGE_EDGES = (8, 22)
AGE_LABELS = ("0-7", "8-21", "22+")

# Labels of the all-advertiser row: the RPM outputs call it Blended, the
# receives outputs call it Total.
BLENDED_LABEL = "Blended"
TOTAL_LABEL = "Total"

# Placeholder shown in empty cells of the text tables.
EMPTY_CELL = "-"

# RPM chart axis: tick spacing in dollars and head room above the maximum.
TICK_STEP = 0.5
TICK_HEADROOM = 1.1

# Platforms the validation jobs accept.
KNOWN_PLATFORMS = ("desktop", "mobile", "tablet")
