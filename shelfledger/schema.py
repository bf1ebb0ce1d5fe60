"""The standard eight-column history schema and its keys."""

HISTORY_TYPES = {
    "ItemCode": "string",
    "WhsCode": "string",
    "OnHand": "double",
    "IsCommited": "double",
    "OnOrder": "double",
    "AvgPrice": "double",
    "ValidFor": "string",
    "RecordDate": "date",
}
HISTORY_COLUMNS = list(HISTORY_TYPES)
HISTORY_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in HISTORY_TYPES.items())
MEASURES = [name for name, dtype in HISTORY_TYPES.items() if dtype == "double"]

# Default values for sources that do not record these columns.
DEFAULTS = {"IsCommited": 0.0, "OnOrder": 0.0, "AvgPrice": 0.0, "ValidFor": "Y"}

# A series is one item at one warehouse; the history has one row per series and day.
SERIES_KEY = ["ItemCode", "WhsCode"]
KEY = [*SERIES_KEY, "RecordDate"]

# Partition columns for tables updated in place, so that a change rewrites at most one month.
YEAR_AND_MONTH = ["Year", "month_start"]

# Sentinel that staff enter instead of a quantity when an item is discontinued.
DISCONTINUED = "DC"
