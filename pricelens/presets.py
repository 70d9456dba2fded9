"""Rule tables and constants of the price pipeline.

Everything here is data: region spellings, island groups, index-region rules,
the declared data checks and the accepted-value lists.  Operators take these as
arguments, so a caller can swap a preset without touching code.
"""

from __future__ import annotations

# Standard region names of the sixteen numbered and named regions, keyed by the
# upper-cased label the price files use.  The mapping of exact labels to names
# must match the source system's published names, so it is written out as is.
REGION_NUMERAL_NAMES = {
    "I": "Region I - Ilocos",
    "II": "Region II - Cagayan Valley",
    "III": "Region III - Central Luzon",
    "IV-A": "Region IV-A - CALABARZON",
    "IV-B": "Region IV-B - MIMAROPA",
    "V": "Region V - Bicol",
    "VI": "Region VI - Western Visayas",
    "VII": "Region VII - Central Visayas",
    "VIII": "Region VIII - Eastern Visayas",
    "IX": "Region IX - Zamboanga Peninsula",
    "X": "Region X - Northern Mindanao",
    "XI": "Region XI - Davao",
    "XII": "Region XII - SOCCSKSARGEN",
    "XIII": "Region XIII - Caraga",
}

NCR = "National Capital Region"
CAR = "Cordillera Administrative Region"
BARMM = "Bangsamoro Autonomous Region"
NATIONAL = "Philippines (National)"

# Exact aliases for price-file region labels: upper-cased, trimmed label -> name.
PRICE_REGION_ALIASES: dict[str, str] = {
    "NATIONAL CAPITAL REGION": NCR,
    "NATIONAL CAPITAL REGION (NCR)": NCR,
    "CORDILLERA ADMINISTRATIVE REGION": CAR,
    "AUTONOMOUS REGION IN MUSLIM MINDANAO": BARMM,
    **{f"REGION {numeral}": name for numeral, name in REGION_NUMERAL_NAMES.items()},
}

# The seventeen standard region names the exact aliases produce.
STANDARD_REGION_NAMES: list[str] = [NCR, CAR, BARMM, *REGION_NUMERAL_NAMES.values()]

# Island groups by standard region name; anything else falls to the default.
ISLAND_GROUPS: dict[str, list[str]] = {
    "Luzon": [
        NCR,
        CAR,
        REGION_NUMERAL_NAMES["I"],
        REGION_NUMERAL_NAMES["II"],
        REGION_NUMERAL_NAMES["III"],
        REGION_NUMERAL_NAMES["IV-A"],
        REGION_NUMERAL_NAMES["IV-B"],
        REGION_NUMERAL_NAMES["V"],
    ],
    "Visayas": [
        REGION_NUMERAL_NAMES["VI"],
        REGION_NUMERAL_NAMES["VII"],
        REGION_NUMERAL_NAMES["VIII"],
    ],
}
DEFAULT_ISLAND_GROUP = "Mindanao"
ISLAND_GROUP_NAMES = ["Luzon", "Visayas", "Mindanao"]

PRICE_TYPES = ["Retail", "Wholesale"]


# Index-workbook region rules.  Each rule is (any_of, none_of, name): the label
# (upper-cased, trimmed) matches when it contains one of ``any_of`` and none of
# ``none_of``.  First matching rule wins; otherwise the trimmed label is kept.
# A rule whose any_of is a 1-tuple ("=", text) matches only the exact label.
_LEADING_RULES = [
    (("=PHILIPPINES",), (), NATIONAL),
    (("NATIONAL CAPITAL",), (), NCR),
    (("CORDILLERA",), (), CAR),
    (("MUSLIM MINDANAO", "BANGSAMORO", "BARMM"), (), BARMM),
]

# Literal substring rules of the original model, where "REGION I" also matches
# "REGION IX" and "REGION IV-A": kept to reconcile with its published numbers.
INDEX_REGION_RULES_AS_WRITTEN = [
    *_LEADING_RULES,
    (("REGION I",), ("REGION II", "REGION III"), REGION_NUMERAL_NAMES["I"]),
    (("REGION II",), ("REGION III",), REGION_NUMERAL_NAMES["II"]),
    (("REGION III",), (), REGION_NUMERAL_NAMES["III"]),
    (("REGION IV-A", "CALABARZON"), (), REGION_NUMERAL_NAMES["IV-A"]),
    (("REGION IV-B", "MIMAROPA"), (), REGION_NUMERAL_NAMES["IV-B"]),
    (("REGION V",), (), REGION_NUMERAL_NAMES["V"]),
    (("REGION VI",), (), REGION_NUMERAL_NAMES["VI"]),
    (("REGION VII",), (), REGION_NUMERAL_NAMES["VII"]),
    (("REGION VIII",), (), REGION_NUMERAL_NAMES["VIII"]),
    (("REGION IX",), (), REGION_NUMERAL_NAMES["IX"]),
    (("REGION X",), (), REGION_NUMERAL_NAMES["X"]),
    (("REGION XI",), (), REGION_NUMERAL_NAMES["XI"]),
    (("REGION XII",), (), REGION_NUMERAL_NAMES["XII"]),
    (("REGION XIII", "CARAGA"), (), REGION_NUMERAL_NAMES["XIII"]),
]

# Corrected rules: after the leading rules, "REGION <numeral>" matches only a
# whole numeral word, then the regional nicknames.
INDEX_REGION_NICKNAMES = [
    ("CALABARZON", REGION_NUMERAL_NAMES["IV-A"]),
    ("MIMAROPA", REGION_NUMERAL_NAMES["IV-B"]),
    ("CARAGA", REGION_NUMERAL_NAMES["XIII"]),
]

# Official index series (by code) that cover each food category of the price files.
OFFICIAL_FOOD_GROUPS = {
    "Cereals And Tubers": ["01.1.1"],
    "Meat, Fish And Eggs": ["01.1.2", "01.1.3"],
    "Milk And Dairy": ["01.1.4"],
    "Oil And Fats": ["01.1.5"],
    "Vegetables And Fruits": ["01.1.6", "01.1.7"],
    "Pulses And Nuts": ["01.1.7"],
    "Sugar And Sweets": ["01.1.8"],
    "Miscellaneous Food": ["01.1.9"],
}

# Month abbreviations of the index workbooks, in calendar order.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Sentinel for NULL parts of a hashed surrogate key, as the key format defines it.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Commodity that holds the forecasts.
RICE = "Rice (well-milled, local)"

# Analysis window of the exploratory reports.
ANALYSIS_SINCE_YEAR = 2018
START_YEAR = 2018
END_YEAR = 2023

# The twenty declared data checks: (table, column, check).
DATA_CHECKS: list[tuple[str, str, str]] = [
    ("silver_prices", "price_date", "not_null"),
    ("silver_prices", "region_name", "not_null"),
    ("silver_prices", "commodity_name", "not_null"),
    ("silver_prices", "price_php", "not_null"),
    ("silver_index", "region_name", "not_null"),
    ("silver_index", "cpi_year", "not_null"),
    ("silver_index", "cpi_value", "not_null"),
    ("dim_region", "region_key", "not_null"),
    ("dim_region", "region_key", "unique"),
    ("dim_region", "region_name", "not_null"),
    ("dim_region", "region_name", "unique"),
    ("dim_commodity", "commodity_key", "not_null"),
    ("dim_commodity", "commodity_key", "unique"),
    ("dim_market", "market_key", "not_null"),
    ("dim_market", "market_key", "unique"),
    ("dim_date", "date_key", "not_null"),
    ("dim_date", "date_key", "unique"),
    ("fact_prices", "price_php", "not_null"),
    ("fact_prices", "region_name", "not_null"),
    ("fact_prices", "price_date", "not_null"),
]
