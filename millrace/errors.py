"""Errors raised by the library itself."""


class InvalidJob(ValueError):
    """A job or its config is invalid. Raised before any output is written."""


def require_list(items: object, param_name: str) -> None:
    """Reject a bare string, which would otherwise be treated as a sequence of characters."""
    if isinstance(items, str):
        raise InvalidJob(f"{param_name} must be a list: write [{items!r}]")
