"""SQL expressions that extract place fields from the address components of a reverse-geocoding response."""

from __future__ import annotations

# The geocoder's address component types that make up a place.
POSTAL_CODE = "postal_code"
NEIGHBOURHOOD = "neighborhood"
BOROUGH = "sublocality"
COUNTY = "administrative_area_level_2"
STATE = "administrative_area_level_1"
PLACE_TAGS = (POSTAL_CODE, NEIGHBOURHOOD, BOROUGH, COUNTY, STATE)

# Placeholder values that are treated as a missing name.
BLANK_NAMES = ("", "0")


def _to_sql_literals(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def has_type(types: str, *expected_types: str) -> str:
    """Check whether the array `types` contains an exact match for any of `expected_types`. Never null."""
    return f"coalesce(arrays_overlap({types}, array({_to_sql_literals(expected_types)})), false)"


def flatten_address_components(results: str) -> str:
    """Flatten the address components of all `results` into one array, in document order."""
    return f"flatten(array_compact({results}.address_components))"


def _get_component_names(components: str, component_type: str, name_field: str) -> str:
    """Return the non-blank names of `component_type`, in document order."""
    predicate = f"{has_type('c.types', component_type)} AND c.{name_field} NOT IN ({_to_sql_literals(BLANK_NAMES)})"
    return f"filter({components}, c -> {predicate}).{name_field}"


def first_component_by_type(components: str, component_type: str) -> str:
    """Return the first non-blank name of `component_type`, or null. States use `long_name`, others `short_name`."""
    return f"get({_get_component_names(components, component_type, 'long_name' if component_type == STATE else 'short_name')}, 0)"


def second_neighborhood(components: str) -> str:
    """Return the second distinct neighbourhood name, comparing case-sensitively."""
    return f"get(array_distinct({_get_component_names(components, NEIGHBOURHOOD, 'short_name')}), 1)"


def first_component_with_fallback(
    components: str, component_type: str, fallback_type: str
) -> str:
    """Return the first non-blank name of `component_type`, falling back to `fallback_type`."""
    return f"coalesce({first_component_by_type(components, component_type)}, {first_component_by_type(components, fallback_type)})"


def extract_place(components: str) -> str:
    """Build a struct of `zip`, `hood_1`, `hood_2` and `borough`, falling back to county and state outside cities."""
    return f"""struct(
        {first_component_by_type(components, POSTAL_CODE)} AS zip,
        {first_component_with_fallback(components, NEIGHBOURHOOD, COUNTY)} AS hood_1,
        {second_neighborhood(components)} AS hood_2,
        {first_component_with_fallback(components, BOROUGH, STATE)} AS borough
    )"""
