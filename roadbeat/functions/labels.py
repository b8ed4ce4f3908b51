"""Display labels, marker categories and marker sizes for alerts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_from_arrays,
    substring_index,
    try_element_at,
    upper,
    when,
)

from roadbeat.functions import ColumnOrName, as_column

# Marker size on the impact map for an alert with zero votes.
BASE_IMPACT = 10

# Default marker category per alert type. Some subtypes override it.
TYPE_CATEGORIES = {
    "ACCIDENT": "accident",
    "CHIT_CHAT": "chit_chat",
    "HAZARD": "hazard",
    "JAM": "jam_moderate",
    "MISC": "hazard",
    "POLICE": "police",
    "ROAD_CLOSED": "road_closed",
}

# Jam subtypes with a dedicated marker.
JAM_CATEGORIES = {
    "JAM_HEAVY_TRAFFIC": "jam_heavy",
    "JAM_STAND_STILL_TRAFFIC": "jam_stand_still",
}

# These types are shown as roadworks when the last word of the subtype is ROADWORK_WORD.
ROADWORK_TYPES = ("HAZARD", "ROAD_CLOSED")
ROADWORK_WORD = "CONSTRUCTION"


def subtype_or_type(
    subtype: ColumnOrName = "subtype", type_: ColumnOrName = "type"
) -> Column:
    """Return an alert's subtype, falling back to its type if the subtype is null or empty."""
    subtype = as_column(subtype)
    return when(subtype != "", subtype).otherwise(as_column(type_))


def normalise_type(requested_type: ColumnOrName) -> Column:
    """Convert a requested type to upper case for lookup. Stored types are never normalised."""
    return upper(requested_type)


def marker_category(
    type_: ColumnOrName = "type", subtype: ColumnOrName = "subtype"
) -> Column:
    """Return an alert's map marker category, or null for an unmapped type."""
    type_ = as_column(type_)
    subtype = as_column(subtype)
    is_roadwork = type_.isin(*ROADWORK_TYPES) & (
        substring_index(subtype, "_", -1) == ROADWORK_WORD
    )
    return coalesce(
        when(is_roadwork, "construction"),
        when(type_ == "JAM", _map_lookup(JAM_CATEGORIES, subtype)),
        _map_lookup(TYPE_CATEGORIES, type_),
    )


def marker_title(
    type_: ColumnOrName = "type",
    subtype: ColumnOrName = "subtype",
    votes: ColumnOrName = "numofthumbsup",
) -> Column:
    """Return a marker's tooltip text, or null if `votes` is null."""
    return concat(
        subtype_or_type(subtype, type_),
        lit(" - thumbs up: "),
        as_column(votes).cast("string"),
    )


def impact_scale(votes: ColumnOrName = "numofthumbsup") -> Column:
    """Return an alert's marker size on the impact map, or null if `votes` is null."""
    return as_column(votes).cast("long") + BASE_IMPACT


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )
