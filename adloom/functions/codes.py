"""Human-readable labels for the criterion codes in demographic reports."""

from collections.abc import Mapping

from adloom.functions.sql import look_up
from adloom.functions.text import empty_to_null

# Advertising platform criterion IDs mapped to their labels.
GENDERS = {"10": "Male", "11": "Female", "20": "Undetermined"}
AGE_RANGES = {
    "503001": "18-24",
    "503002": "25-34",
    "503003": "35-44",
    "503004": "45-54",
    "503005": "55-64",
    "503006": "65 or more",
    "503999": "Undetermined",
}


def decode(code: str, labels: Mapping[str, str]) -> str:
    """Map a code to its label. Unknown codes pass through unchanged so new segments appear in reports."""
    return look_up(code, labels, otherwise=code)


def extract_criterion_id(resource_name: str) -> str:
    """The code that ends a resource name like 'customers/1/genderViews/5~10'; a bare code is its own id."""
    return empty_to_null(f"substring_index({resource_name}, '~', -1)")
