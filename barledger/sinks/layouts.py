"""Physical layouts of the warehouse tables: partitioning, distribution and sort order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barledger import schemas

PARTITION_COLUMN = "part"

Reducer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical layout.

    `partition_by` is a SQL expression for a row's partition directory, `part=<value>`, whose value
    consists of letters, digits, signs and underscores. The source columns stay in the data files,
    so no value has to round-trip through a directory name. `distribute_by` and `sort_by` act like
    a warehouse's distribution and sort keys. In an `ordered` table, the files of a single write
    cover non-overlapping ranges of `sort_by`.

    `warehouse_keys` is the DDL for these keys in databases that support them. Setting `fold` marks
    the table as a changelog (see `changelog`); it is the reducer that produces the current rows.
    """

    schema: StructType
    partition_by: str = "'all'"
    distribute_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    ordered: bool = False
    warehouse_keys: str = ""
    fold: Reducer | None = None


def hash_bucket(column: str, buckets: int = 8) -> str:
    """Return a hash-bucketing `partition_by` expression for tables that are merged by key.

    A bucket may contain any number of files.
    """
    return f"pmod(xxhash64({column}), {buckets})"


# One partition per process date, plus one for all rows with a null or malformed process date.
# Loads preserve arrival order and need no shuffle; compaction clusters the rows by ticker.
SNAPSHOTS = Layout(
    schemas.PRICE_SNAPSHOTS,
    partition_by=r"if(process_date rlike r'\A[+-]?\d{4,7}-\d\d-\d\d\z', process_date, 'other')",
    sort_by=("ticker", "date"),
    warehouse_keys='DISTKEY("process_date") SORTKEY("process_date")',
)
PRICES = Layout(
    schemas.PRICES,
    sort_by=("date", "ticker"),
    ordered=True,
    warehouse_keys='DISTKEY("date") SORTKEY("date")',
)
REPOS = Layout(
    schemas.REPOS,
    sort_by=("project_name", "id"),
    ordered=True,
    warehouse_keys='SORTKEY("project_name")',
)

# `action` records how the last merge into the row's partition affected the row.
CURRENT_PRICES = Layout(
    schemas.build_schema(schemas.PRICES, action=schemas.TEXT),
    partition_by="concat(year(date), 'q', quarter(date))",
    distribute_by=(PARTITION_COLUMN,),
    sort_by=("ticker", "date"),
)


def current_repos_layout(buckets: int = 8) -> Layout:
    """Build the layout of the current repositories table, bucketed by id.

    A merge rewrites every bucket that contains a change, so a large catalog needs many buckets.
    """
    return Layout(
        schemas.build_schema(schemas.REPOS, action=schemas.TEXT),
        partition_by=hash_bucket("id", buckets),
        distribute_by=(PARTITION_COLUMN,),
        sort_by=("id",),
    )


CURRENT_REPOS = current_repos_layout()
