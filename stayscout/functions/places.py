"""Column helpers for city names, state codes and regions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, translate, when

UNKNOWN_CITY = "Unknown"

# Postal abbreviations of Canada's 13 provinces and territories and the 50 US states (excluding DC).
CANADIAN_PROVINCES = tuple("AB BC MB NB NL NS NT NU ON PE QC SK YT".split())
US_STATES = tuple(
    "AK AL AR AZ CA CO CT DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY".split()
)


def city_or_unknown(city: Column) -> Column:
    """Replace a null or empty city with ``Unknown``. Case and whitespace are not normalized."""
    return when(city != "", city).otherwise(UNKNOWN_CITY)


def non_null_location_columns() -> dict[str, Column]:
    """Return ``city`` and ``state`` expressions with nulls filled, for use as grouping keys."""
    return {"city": city_or_unknown(col("city")), "state": coalesce("state", lit(""))}


def region(state: Column) -> Column:
    """Map a state code to ``Canada`` or ``US`` by exact match, defaulting to ``Other``."""
    return (
        when(state.isin(*CANADIAN_PROVINCES), "Canada")
        .when(state.isin(*US_STATES), "US")
        .otherwise("Other")
    )


def first_state(business_id: Column, state: Column) -> Column:
    """Return the state of a group's lowest business ID, breaking ties by lowest state, nulls last."""
    return F.min(struct(business_id, state.isNull(), state.alias("first_state")))[
        "first_state"
    ]


def sanitize_path_segment(name: Column) -> Column:
    """Replace slashes and backslashes with ``_``. Distinct names may collide as a result."""
    return translate(name, "/\\", "__")
