"""DuckDB SQL equivalents of the queries, for verifying results without Spark.

Each statement is stored in the `sql` directory of its query's package. A `${name}` placeholder
expands to the statement called `name`.
"""

import re
from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def equivalent_sql(name: str) -> str:
    """Load the statement called `name`, recursively expanding references to other statements."""
    template = STATEMENTS[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: equivalent_sql(match[1]), template)
