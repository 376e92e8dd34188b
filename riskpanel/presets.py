"""Default parameters: region boxes, relevance presets, value sets, rules and column lists.

These are defaults handed to operators, never constants buried inside them.
"""

from __future__ import annotations

# Region boxes, inclusive, in priority order (first match wins): name, lat_min, lat_max, lon_min, lon_max.
DEFAULT_BOXES = [
    ("hormuz", 25.0, 27.5, 55.5, 58.0),
    ("mar_rojo", 11.0, 20.0, 41.0, 45.0),
    ("golfo_persico", 23.0, 26.0, 50.0, 56.0),
]
HORMUZ_BOX = DEFAULT_BOXES[0]

# Region labels for coordinates that are missing or fall outside every box.
UNKNOWN_REGION = "desconocida"
WIDE_REGION = "region_amplia"

# Conflict event types counted as violent.
VIOLENT_TYPES = ["Explosions/Remote violence", "Battles", "Violence against civilians"]
EXPLOSIONS = "Explosions/Remote violence"

# Curated incident types counted as direct attacks.
DIRECT_ATTACK_TYPES = ["missile_attack", "drone_attack", "airstrike", "seizure"]

# News QuadClass value counted as conflict.
CONFLICT_QUADCLASS = 3

# News relevance presets: exact country codes, place words, actor words (substring, any case).
NEWS_LIVE = {
    "codes": ["IRN", "ISR", "UAE", "OMN", "US"],
    "places": ["Hormuz", "Iran", "Israel", "Persian Gulf", "Strait"],
    "actors": [],
}
NEWS_BACKFILL = {
    "codes": ["IRN", "ISR", "UAE", "OMN", "US", "SAU"],
    "places": ["Iran", "Israel", "Hormuz", "Persian Gulf", "Gaza", "Lebanon"],
    "actors": [],
}
NEWS_REFINE = {
    "codes": ["IRN", "US", "YEM", "IRQ", "SYR", "JOR", "ISR", "SAU"],
    "places": ["Iran", "Hormuz", "Persian Gulf", "Yemen", "Red Sea", "United States",
               "Iraq", "Syria", "Jordan", "Gulf"],
    "actors": ["IRAN", "UNITED STATES", "HOUTHI", "IRGC", "PENTAGON", "BIDEN", "TRUMP"],
}
NEWS_CODE_COLUMNS = ["Actor1CountryCode", "Actor2CountryCode", "ActionGeo_CountryCode"]
NEWS_PLACE_COLUMNS = ["Actor1Geo_FullName", "Actor2Geo_FullName", "ActionGeo_FullName"]
NEWS_ACTOR_COLUMNS = ["Actor1Name", "Actor2Name"]

# Keywords that make a listed news article maritime-relevant (lower case).
ARTICLE_KEYWORDS = ["hormuz", "iran", "houthi", "red sea", "gulf", "strait", "vessel", "ship"]

# Risk levels in order, with their codes.
RISK_LEVELS = ["BAJO", "MEDIO", "ALTO"]

# Risk rules: each tier is a list of (column, operator, threshold) tests joined by OR.
RISK_RULES = {
    "ALTO": [
        ("acled_hormuz_n_violentos", ">", 0),
        ("acled_hormuz_fatalities", ">", 0),
        ("maritime_severidad_max", ">=", 4),
        ("ukmto_n_attacks", ">=", 2),
    ],
    "MEDIO": [
        ("ukmto_n_attacks", ">=", 1),
        ("ukmto_n_incidentes", ">=", 1),
        ("maritime_severidad_max", ">=", 2),
        ("maritime_n_incidentes", ">=", 1),
        ("acled_region_n_explosions", ">", 35),
        ("gdelt_n_conflicto", ">", 10),
    ],
}

# Panel columns that get a lagged 7-day moving average.
MA7_COLUMNS = [
    "acled_hormuz_n_violentos",
    "acled_region_n_explosions",
    "gdelt_n_conflicto",
    "maritime_severidad_sum",
    "maritime_n_incidentes",
    "ukmto_n_attacks",
]

# Panel columns dropped before modelling, then log1p and binarised ones.
DROP_COLUMNS = [
    "opensky_n_grounded", "ukmto_n_hijack", "ukmto_n_suspicious", "opensky_n_airborne",
    "opensky_n_vuelos", "opensky_alt_media", "opensky_vel_media", "gdelt_n_articles",
    "gdelt_n_mentions", "maritime_severidad_sum", "acled_hormuz_fatalities", "dia_del_año",
]
LOG_COLUMNS = [
    "gdelt_n_conflicto", "gdelt_n_eventos", "ukmto_n_attacks", "gdelt_n_conflicto_ma7",
    "acled_region_fatalities",
]
BINARY_COLUMNS = ["acled_hormuz_n_violentos", "maritime_n_hormuz"]

# Features averaged per month for the month profile and clustering.
PROFILE_COLUMNS = [
    "gdelt_n_eventos", "gdelt_goldstein_mean", "gdelt_goldstein_min", "gdelt_n_conflicto",
    "ukmto_n_incidentes", "ukmto_n_attacks", "maritime_n_incidentes", "maritime_severidad_max",
    "acled_region_n_explosions",
]

# Panel columns charted in histograms and box plots.
CHART_COLUMNS = [
    "acled_region_n_violentos", "acled_hormuz_n_violentos", "gdelt_goldstein_mean",
    "gdelt_n_conflicto", "ukmto_n_attacks", "maritime_severidad_max",
]

# Month names as written in bulletin dates, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]
MONTH_ABBREVIATIONS = [m[:3] for m in MONTH_NAMES]

# Bulletin line patterns.
ADVISORY_HEADER = r"(?i)^(Advisory|Attack|Suspicious Activity|Hijack|Warning)\s+UKMTO\s+#(\d+)$"
ADVISORY_DATE = r"(?i)^(\d{1,2})\s+(" + "|".join(MONTH_NAMES) + r")\s+(\d{4})$"
LOCATION_HINT = r"\d+NM\s+\w+\s+of\s+[^,.]+"
ARCHIVE_LINE = r"^(UKMTO\s+INCIDENT\s+[\w/]+)\s+(\d{2}/\d{2}/\d{4})\s+(\d{2}:\d{2})\s+(.+)$"
LOOSE_HEADER_ID = r"UKMTO #\d+|\d{4}-\d+"
LOOSE_DATE = r"^\d{1,2}\s+(" + "|".join(MONTH_ABBREVIATIONS) + r")\s+\d{4}"
LOOSE_COORDS = r"\d+°\d+'\s*[NS].*\d+°\d+'\s*[EW]"
