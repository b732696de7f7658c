"""Name match keys used to join rosters to entities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the
# information separators U+001C..U+001F.
STRIP_CHARS = (
    "\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)
_EDGE_SPACE = f"\\A[{STRIP_CHARS}]+|[{STRIP_CHARS}]+\\z"


def unicode_strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, NBSP, U+001C-U+001F...)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def match_key(c: Column | str) -> Column:
    """Strip edge white space, then lower-case. NULL stays NULL.

    No accent folding and no Unicode normalisation: NFC and NFD spellings of the
    same name produce different keys, as the roster matching expects.
    """
    return F.lower(unicode_strip(c))
