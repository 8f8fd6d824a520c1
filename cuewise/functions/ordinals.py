"""Numeric story-order key of a line id.

Line ids are 'L' followed by the line's ordinal. The ordinal orders lines numerically
('L99' before 'L100'); leading zeros are allowed, so 'L07' and 'L7' share 7. An id without
a leading 'L' (including the empty id of an empty list) gets ordinal 0. An 'L' followed by
anything but ASCII digits has no valid ordinal: the expression yields null. An ordinal that
doesn't fit a 64-bit integer is an error that names the id, not a lost line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_ordinal(line_id: Column | str) -> Column:
    lid = F.col(line_id) if isinstance(line_id, str) else line_id
    digits = F.substring(lid, 2, 1 << 30)
    return (
        F.when(lid.isNull(), F.lit(None).cast("long"))
        .when(~lid.startswith("L"), F.lit(0).cast("long"))
        .when(digits.rlike(r"^[0-9]+\z"), F.coalesce(
            digits.try_cast("long"),
            F.raise_error(F.concat(F.lit("line ordinal is too large: "), lid)).cast("long")))
        .otherwise(F.lit(None).cast("long"))
    )
