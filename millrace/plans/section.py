"""Validated access to the sections of a job config.

Validation and placeholder substitution happen lazily, when an entry is accessed. Sections that the
job does not use may therefore be incomplete.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import Any, TypeVar

from millrace.errors import InvalidJob
from millrace.options import format_option_value, find_option, merge_options

Choice = TypeVar("Choice")

PLACEHOLDER = re.compile(r"\$\{([\w.-]+)\}")
REQUIRED: Any = object()


def flatten(entries: Mapping, prefix: str = "") -> dict[str, object]:
    """Flatten nested mappings into dotted keys: {'es': {'port': 1}} becomes {'es.port': 1}."""
    flattened = {}
    for key, value in entries.items():
        if isinstance(value, Mapping):
            flattened |= flatten(value, f"{prefix}{key}.")
        else:
            flattened[f"{prefix}{key}"] = value
    return flattened


def resolve_choice(name: str, choices: Mapping[str, Choice], label: str) -> Choice:
    """Look up a choice by name (case-insensitive), raising `InvalidJob` if it is unknown."""
    if name.lower() not in choices:
        raise InvalidJob(f"unknown {label} {name!r}; choose from {', '.join(choices)}")
    return choices[name.lower()]


class Section:
    """A table or list in a job config that tracks its key path for error messages."""

    def __init__(
        self, entries: Mapping, variables: Mapping[str, object], path: str = ""
    ):
        self._entries = entries
        self._values = variables
        self._place = path

    @classmethod
    def root(cls, config: Mapping, parameters: Mapping[str, object]) -> Section:
        """Create the root section.

        `${name}` resolves from the supplied parameters first, then the config's `parameters`
        section, then any other config entry.
        """
        defaults = flatten(config.get("parameters", {}))
        return cls(config, {**flatten(config), **defaults, **parameters})

    def __iter__(self) -> Iterator:
        return iter(self._entries)

    def __contains__(self, key: object) -> bool:
        return key in self._entries

    def place_of(self, key: str | int) -> str:
        return f"{self._place}.{key}" if self._place else str(key)

    def holds_table(self, key: str | int) -> bool:
        return isinstance(self._entries.get(key), Mapping)

    def holds_list(self, key: str | int) -> bool:
        return isinstance(self._entries.get(key), (list, tuple))

    def _require(self, key: str | int, is_valid: bool, expected: str) -> Any:
        if key not in self:
            raise InvalidJob(f"{self.place_of(key)} is missing")
        if not is_valid:
            raise InvalidJob(f"{self.place_of(key)} must be {expected}")
        return self._entries[key]

    def _fill(self, text: str, key: str | int, resolving: tuple[str, ...] = ()) -> str:
        def resolve_placeholder(match: re.Match) -> str:
            name = match[1]
            if name not in self._values or name in resolving:
                raise InvalidJob(f"{self.place_of(key)} needs a value for ${{{name}}}")
            return self._fill(
                format_option_value(self._values[name]), key, (*resolving, name)
            )

        return PLACEHOLDER.sub(resolve_placeholder, text)

    def table(self, key: str | int, required: bool = True) -> Section:
        entries = {}
        if required or key in self:
            entries = self._require(key, self.holds_table(key), "a table")
        return Section(entries, self._values, self.place_of(key))

    def list(self, key: str, required: bool = True) -> Section:
        """Return the list at `key` as a section keyed by index."""
        items = []
        if required or key in self:
            items = self._require(key, self.holds_list(key), "a list")
        return Section(dict(enumerate(items)), self._values, self.place_of(key))

    def text(self, key: str | int, default: str | None = REQUIRED) -> str | None:
        if self._entries.get(key) is None and default is not REQUIRED:
            return default
        is_scalar = not (self.holds_table(key) or self.holds_list(key))
        value = self._require(
            key, is_scalar and self._entries.get(key) is not None, "one value"
        )
        return self._fill(format_option_value(value), key)

    def texts(self, key: str, required: bool = True) -> tuple[str, ...]:
        items = self.list(key, required)
        return tuple(items.text(index) for index in items)

    def flag(self, key: str, default: bool = False) -> bool:
        text = self.text(key, format_option_value(default))
        return resolve_choice(
            text, {"true": True, "false": False}, f"value of {self.place_of(key)}:"
        )

    def number(
        self, key: str, number_type: type = int, default: float | None = REQUIRED
    ):
        if key not in self and default is not REQUIRED:
            return default
        text = self.text(key)
        try:
            return number_type(text)
        except ValueError:
            raise InvalidJob(
                f"{self.place_of(key)} must be a number, not {text!r}"
            ) from None

    def options(self, key: str) -> dict[str, str]:
        """Return the options at `key` flattened to dotted names, or an empty dict if absent."""
        table = self.table(key, required=False)
        flattened = Section(flatten(table._entries), self._values, table._place)
        return {name: flattened.text(name) for name in flattened}

    def connector_options(self) -> dict[str, str]:
        """Merge a connector's `required` and `optional` options; `optional` takes precedence."""
        return merge_options(self.options("required"), self.options("optional"))

    def required_option(self, name: str) -> str:
        value = find_option(self.connector_options(), name)
        if not value:
            raise InvalidJob(f"{self.place_of('required')}.{name} is missing")
        return value
