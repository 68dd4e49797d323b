"""Column expressions for parsing URLs. Components are empty if the URL is null or lacks ``://``."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Matches the TLD, or a common second-level domain under a country-code TLD (e.g. co.uk).
SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)"
HOST_END_PATTERN = r"\.?(?::[0-9]*)?$"


def extract_host(url: str | Column) -> Column:
    """Extract the text between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: str | Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)


def extract_suffix(host: str | Column) -> Column:
    """Extract the suffix (``org``, ``co.uk``); empty for IP addresses and single-label hosts."""
    return regexp_extract(host, rf"\.({SUFFIX_PATTERN}){HOST_END_PATTERN}", 1)


def extract_registered_domain(host: str | Column) -> Column:
    """Extract the suffix and the label preceding it; empty if the host has no suffix."""
    return regexp_extract(
        host, rf"(?:^|[.@])([^.@]*\.{SUFFIX_PATTERN}){HOST_END_PATTERN}", 1
    )
