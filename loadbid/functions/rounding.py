"""Report rounding: scale, round half to even on the binary value, scale back.

This matches how the report has always been rounded (1.015 to two places is
1.01, because 101.49999... rounds down), which differs from `round` and
`bround`, which round the decimal representation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_report(x: Column, places: int) -> Column:
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
