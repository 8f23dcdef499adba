"""Table name validation for safe interpolation into SQL."""

import re

_IDENTIFIER_PATTERN = r"[A-Za-z][A-Za-z0-9_]*"


def split_table_name(name: str) -> tuple[str | None, str]:
    """Parse `table` or `schema.table` into (schema, table); raise ValueError for anything else."""
    match = re.fullmatch(
        rf"(?:({_IDENTIFIER_PATTERN})\.)?({_IDENTIFIER_PATTERN})", name
    )
    if match is None:
        raise ValueError(f"{name!r} is not a table name like prices or market.prices")
    return match[1], match[2]
