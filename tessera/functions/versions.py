"""Ordering of dotted software versions.

Versions compare as lists of integers split on ``.``, so ``1.9.03`` comes
before ``1.10.00``. Spark orders arrays element by element, so the integer
array itself is the sort key; the text breaks ties between spellings such as
``1.10`` and ``1.10.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_parts(version: Column) -> Column:
    """``'1.10.00'`` -> ``[1, 10, 0]``; a part that is not a number becomes null."""
    return F.when(version.isNotNull(),
                  F.transform(F.split(version, r"\."), lambda p: p.try_cast("int")))


def version_key(version: Column) -> Column:
    """A sortable key: integer parts first, then the text itself."""
    return F.struct(version_parts(version).alias("parts"), version.alias("text"))
