"""Helpers for reader and writer options and service addresses."""

from __future__ import annotations

from collections.abc import Mapping

Options = Mapping[str, object]

FOLDER_SCHEME = "folder:"


def format_option_value(value: object) -> str:
    """Convert an option value to the string format Spark expects."""
    return str(value).lower() if isinstance(value, bool) else str(value)


def merge_options(*option_maps: Options) -> dict[str, str]:
    """Merge option maps. Later maps take precedence and keys are case-insensitive, as in Spark."""
    merged = {
        name.lower(): (name, value)
        for options in option_maps
        for name, value in options.items()
    }
    return {name: format_option_value(value) for name, value in merged.values()}


def find_option(options: Options, name: str, default: str | None = None) -> str | None:
    """Look up an option by name (case-insensitive)."""
    normalized = {
        key.lower(): format_option_value(value) for key, value in options.items()
    }
    return normalized.get(name.lower(), default)


def without_options(options: Options, *names: str) -> dict[str, str]:
    """Return the options without the given names (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return {
        key: format_option_value(value)
        for key, value in options.items()
        if key.lower() not in excluded
    }


def to_folder_address(path: str) -> str:
    """Return a `folder:` address for using a directory in place of a broker or search cluster."""
    return FOLDER_SCHEME + path


def parse_folder_address(address: str | None) -> str | None:
    """Return the path from a `folder:` address, or None for a real service address."""
    if address and address.startswith(FOLDER_SCHEME):
        return address.removeprefix(FOLDER_SCHEME)
    return None
