"""Category rule sets of the vehicle, charging and rail reports.

Each rule set is plain data consumed by :func:`recode`, so a rule change is a
data change.  The values are the category names the published reports use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.text import first_match_or_keep

OTHER_FUELS = "Øvrige drivmidler"
ALL_FUELS = "Drivmidler i alt"
PLUGIN_HYBRID = "Plug-in-hybrid"

# Fuel labels of the statistics cubes that keep their own group.
CUBE_KEPT_FUELS = [ALL_FUELS, "Benzin", "Diesel", "El"]

# Workbook fuel cells are first reduced to the first match of this pattern.
FUEL_MATCH = "PHEV|El"

# Truck workbooks: fuels folded into "other"; fuels that stay as they are.
TRUCK_OTHER_FUELS = ["Benzin", "PHEV", "Brint", "Ukendt"]
TRUCK_KEPT_FUELS = ["Diesel", "Gas", "El"]

# Bus workbooks: as trucks, but gas joins "other".
BUS_OTHER_FUELS = ["Benzin", "Gas", "PHEV", "Brint", "Ukendt"]
BUS_KEPT_FUELS = ["Diesel", "El"]

# Used-import workbooks: fuels folded into "other", and one-to-one renames.
USED_IMPORT_OTHER_FUELS = ["Brint", "Ukendt", "Gas", "Hybrid (HEV), diesel/el", "Hybrid (HEV), benzin/el"]
USED_IMPORT_RENAMES = {
    "Benzin (MHEV)": "Benzin",
    "Diesel (MHEV)": "Diesel",
    "PHEV": PLUGIN_HYBRID,
    "Total for rapport": "Total",
}

# Fossil class of the year-to-date tables.
FOSSIL_CLASS = "Fossil biler"
FOSSIL_FUELS = ["Benzin", "Diesel"]
YTD_KEPT_CLASSES = ["El", PLUGIN_HYBRID, ALL_FUELS]

# Declared fuel order of the car stock chart, first to last.
CAR_FUEL_ORDER = [OTHER_FUELS, "Benzin", "Diesel", PLUGIN_HYBRID, "El"]

# Charge-point power ranges to charging classes.
CHARGER_CLASSES = {
    "A 0-22kW": "Normallader",
    "B 23-49kW": "Hurtiglader",
    "C 50-99kW": "Hurtiglader",
    "D 100-149kW": "Lynlader",
    "E 150- kW": "Lynlader",
}
CHARGER_UNKNOWN_CLASS = "Uoplyst"
CHARGER_CLASS_COLUMNS = [
    ("normallader", "Normallader"),
    ("hurtiglader", "Hurtiglader"),
    ("lynlader", "Lynlader"),
    ("uoplyst", "Uoplyst"),
]

# Bus usages shown by usage, and usages left out of the bus totals.
BUS_SHOWN_USAGES = ["Rutekørsel", "Turistkørsel", "Skolekørsel"]
BUS_SPECIAL_USAGE = "Særlig anvendelse"
BUS_NEW_EXCLUDED_USAGES = ["Særlig anvendelse", "Redningskøretøj", "Privat kørsel"]

# Train type codes of the monthly report text.
RAIL_TRAIN_TYPES = {
    "F&R": "Fjern- og regionaltog",
    "S-TOG": "S-tog",
    "KYST": "Kystbane",
    "LOKAL": "Lokaltog",
}
# Rolling-stock names of the monthly report text.
RAIL_STOCK_TYPES = {"DD-": "Dobbeltdækkere", "IC1-": "IC1-vogne", "S-tog": "SA/SE"}

# Forecast fuel names.
FORECAST_FUEL_RENAMES = {"Total": ALL_FUELS, "Øvrige": "Oevrige"}


def recode(c, mapping: dict[str, str] | None = None, groups: Sequence[tuple[Sequence[str], str]] = (),
           keep: Sequence[str] = (), default="keep") -> Column:
    """First-match many-to-one recode.

    ``mapping`` renames single values, ``groups`` folds sets of values into one
    name, ``keep`` lists values kept as they are; anything else becomes
    ``default`` ('keep' keeps it, None gives NULL, any other text is a bucket).
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None

    def add(cond, value):
        nonlocal expr
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)

    for src, dst in (mapping or {}).items():
        add(c == src, F.lit(dst))
    for values, dst in groups:
        add(c.isin(list(values)), F.lit(dst))
    if keep:
        add(c.isin(list(keep)), c)
    if default == "keep":
        fallback = c
    elif default is None:
        fallback = F.lit(None).cast("string")
    else:
        fallback = F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def cube_fuel_group(label) -> Column:
    """Cube fuel label to fuel group: '…hybrid…' to Plug-in-hybrid, four kept, rest other."""
    label = F.col(label) if isinstance(label, str) else label
    return (
        F.when(label.contains("hybrid"), F.lit(PLUGIN_HYBRID))
        .when(label.isin(CUBE_KEPT_FUELS), label)
        .otherwise(F.lit(OTHER_FUELS))
    )


def truck_fuel_group(cell) -> Column:
    m = first_match_or_keep(cell, FUEL_MATCH)
    return recode(m, groups=[(TRUCK_OTHER_FUELS, OTHER_FUELS)], keep=TRUCK_KEPT_FUELS, default=None)


def bus_fuel_group(cell) -> Column:
    m = first_match_or_keep(cell, FUEL_MATCH)
    return recode(m, groups=[(BUS_OTHER_FUELS, OTHER_FUELS)], keep=BUS_KEPT_FUELS, default=None)


def used_import_fuel_group(cell) -> Column:
    m = first_match_or_keep(cell, FUEL_MATCH)
    return recode(m, mapping=USED_IMPORT_RENAMES, groups=[(USED_IMPORT_OTHER_FUELS, OTHER_FUELS)])


def fuel_class(group) -> Column:
    """Fuel group to the year-to-date class; other fuels give NULL."""
    return recode(group, groups=[(FOSSIL_FUELS, FOSSIL_CLASS)], keep=YTD_KEPT_CLASSES, default=None)


def charger_class(power_range) -> Column:
    return recode(power_range, mapping=CHARGER_CLASSES, default=CHARGER_UNKNOWN_CLASS)
