"""Helpers for built-in expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(use: Callable[[Column], Column], **values: Column) -> Column:
    """``use(v)``, where ``v.name`` is each of ``values``, computed once for each row.

    Inside the function of a transform or a filter, a column expression would be computed anew for each
    element, and so take time with the square of the array's length.
    """
    return F.transform(F.array(F.struct(*(v.alias(k) for k, v in values.items()))), use)[0]
