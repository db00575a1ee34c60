"""Normalising event names into identifier-like labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that become '_' (space and slash) and characters that are deleted.
UNDERSCORE_CHARS = " /"
DELETED_CHARS = "'.()[]"


def normalize_name(col: Column | str) -> Column:
    """Lower-case, then space and '/' to '_' one for one, then delete ' . ( ) [ ].

    ``translate`` deletes the characters of its source set that have no counterpart,
    so one call does both steps. The rule is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), UNDERSCORE_CHARS + DELETED_CHARS, "_" * len(UNDERSCORE_CHARS))


_DELETE = re.compile("[" + re.escape(DELETED_CHARS) + "]")


def normalize_name_py(name: str) -> str:
    """The same rule for column names known on the driver."""
    lowered = name.lower()
    for ch in UNDERSCORE_CHARS:
        lowered = lowered.replace(ch, "_")
    return _DELETE.sub("", lowered)
