"""String normalisation for comparing names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. `lower` would also map some non-ASCII letters to ASCII."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
