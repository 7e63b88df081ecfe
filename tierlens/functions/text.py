"""Text columns as people type them: spellings that differ only in case and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: Column) -> Column:
    """Lower-cased and trimmed, with every run of Unicode white space (no-break spaces too) as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


#: The same in DuckDB's SQL, for a column named Ward.
FOLDED_WARD_SQL = r"trim(regexp_replace(lower(Ward), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))"
