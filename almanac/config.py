"""Settings shared by the jobs: comfort thresholds, the archive span, month labels and default places.

Every operator takes these as parameters; the values here are the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ComfortThresholds:
    """Bounds of a travel-friendly day.

    The temperature bounds are inclusive and apply to the rounded daily average;
    precipitation and wind must stay strictly below their limits.
    """

    min_temperature_c: float = 18.0
    max_temperature_c: float = 28.0
    max_precipitation_mm: float = 1.0
    max_wind_speed_kmh: float = 25.0


DEFAULT_THRESHOLDS = ComfortThresholds()

# Span requested from the archive service, in the place's own calendar.
ARCHIVE_START_DATE = "2021-01-01"
ARCHIVE_END_DATE = "2025-12-31"

# Daily measures requested from the archive service, in request order.
ARCHIVE_DAILY_MEASURES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "wind_speed_10m_max",
)

# Archive measure name -> processed column name.
MEASURE_COLUMNS = {
    "temperature_2m_max": "max_temperature_c",
    "temperature_2m_min": "min_temperature_c",
    "precipitation_sum": "precipitation_mm",
    "wind_speed_10m_max": "max_wind_speed_kmh",
}

# English month names, January..December, as stored in the processed table.
ENGLISH_MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Hebrew month names, January..December, the display labels of the monthly summary.
HEBREW_MONTH_NAMES = (
    "ינואר", "פברואר", "מרץ", "אפריל", "מאי", "יוני",
    "יולי", "אוגוסט", "ספטמבר", "אוקטובר", "נובמבר", "דצמבר",
)

# The four places of the base batch job: name, latitude, longitude.
DEFAULT_LOCATIONS = (
    ("Tel Aviv", 32.0853, 34.7818),
    ("New York", 40.7128, -74.0060),
    ("London", 51.5074, -0.1278),
    ("Bangkok", 13.7563, 100.5018),
)

# Requests to the remote services give up after this many seconds.
HTTP_TIMEOUT_SECONDS = 30

# The place search returns at most this many candidates per term.
MAX_PLACE_CANDIDATES = 5

# A search term shorter than this, after trimming, is not sent.
MIN_SEARCH_TERM_LENGTH = 3
