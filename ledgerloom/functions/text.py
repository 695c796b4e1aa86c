"""Text cleaning for category labels, names and column headers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the cleaners: ASCII letters, digits, underscore, white space
# (and the dot for the delivery variant). Everything else is deleted.
_KEEP = r"A-Za-z0-9_\s"


def clean_text(col: Column | str, keep_dots: bool = False) -> Column:
    """Normalise a free-text label.

    Deletes every character except ASCII letters, digits, ``_`` and white
    space (plus ``.`` when ``keep_dots``), trims white space at both ends, then
    upper-cases the first character and lower-cases the rest. NULL becomes the
    empty string. Inner runs of blanks are kept (``"Meat & fish"`` becomes
    ``"Meat  fish"``). ``(?U)`` makes ``\\s`` match Unicode white space.
    """
    c = F.col(col) if isinstance(col, str) else col
    keep = _KEEP + (r"." if keep_dots else "")
    s = F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), f"(?U)[^{keep}]", "")
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substr(s, F.lit(2))))


def normalize_name(name: str, keep_dots: bool = False) -> str:
    """Snake-case a column header.

    In order: remove every ``[...]`` part, ``#`` becomes ``num``, each run of
    white space becomes ``_``, characters other than ASCII letters, digits,
    ``_`` and white space (and ``.`` when ``keep_dots``) are deleted, the
    result is trimmed and lower-cased. ``"Cost [x]"`` becomes ``"cost_"``.
    """
    s = re.sub(r"\[.*?\]", "", name)
    s = s.replace("#", "num")
    s = re.sub(r"\s+", "_", s)
    keep = r"A-Za-z0-9_\s" + (r"." if keep_dots else "")
    s = re.sub(f"[^{keep}]", "", s)
    return s.strip().lower()
