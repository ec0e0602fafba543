"""Table and column name normalization.

Each rule has a Python implementation for names in a schema and a column expression for names stored in data.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "__"

# Names over PostgreSQL's identifier limit keep their head and tail, with a hash tag in between.
MAX_NAME_LENGTH = 63
_HEAD, _TAG, _TAIL = 29, 6, 28

_WORD_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])"
_NON_ALPHANUMERIC = r"[^A-Za-z0-9]+"
_BEFORE_LEADING_DIGIT = r"^(?=[0-9])"


def normal_name(name: str) -> str:
    """Normalize a key to snake case: ``towBar``, ``+1`` and ``-1`` become ``tow_bar``, ``x1`` and ``_1``.

    ``__`` is preserved as the path separator, so reloading normalized data leaves names unchanged.
    """

    def normalize_segment(segment: str) -> str:
        words = re.sub(_WORD_BOUNDARY, "_", segment).replace("+", "x")
        return re.sub(
            _BEFORE_LEADING_DIGIT, "_", re.sub(_NON_ALPHANUMERIC, "_", words).lower()
        )

    return SEPARATOR.join(map(normalize_segment, name.split(SEPARATOR)))


def normal_name_of(name: Column) -> Column:
    """Apply the ``normal_name`` rule as a column expression."""

    def normalize_segment(segment: Column) -> Column:
        words = F.translate(F.regexp_replace(segment, _WORD_BOUNDARY, "_"), "+", "x")
        return F.regexp_replace(
            F.lower(F.regexp_replace(words, _NON_ALPHANUMERIC, "_")),
            _BEFORE_LEADING_DIGIT,
            "_",
        )

    return F.array_join(
        F.transform(F.split(name, SEPARATOR), normalize_segment), SEPARATOR
    )


def short_name(name: str) -> str:
    """Shorten a name to at most 63 characters, replacing the middle with a deterministic hash of the full name."""
    if len(name) <= MAX_NAME_LENGTH:
        return name
    digest = int(hashlib.sha256(name.encode()).hexdigest()[:15], 16)
    tag = np.base_repr(digest, 36).lower().rjust(_TAG, "0")[-_TAG:]
    return name[:_HEAD] + tag + name[-_TAIL:]


def short_name_of(name: Column) -> Column:
    """Apply the ``short_name`` rule as a column expression."""
    digest = F.lower(F.conv(F.substring(F.sha2(name, 256), 1, 15), 16, 36))
    tag = F.lpad(F.right(digest, F.lit(_TAG)), _TAG, "0")
    shortened = F.concat(F.left(name, F.lit(_HEAD)), tag, F.right(name, F.lit(_TAIL)))
    return F.when(F.length(name) > MAX_NAME_LENGTH, shortened).otherwise(name)


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
