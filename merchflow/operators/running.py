"""Running totals per key that no task has to hold a whole key for.

``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task.  Here rows
carry a global position in (key, order) and a chunk number (consecutive positions, at
most a fixed number of rows per chunk, see ``operators.ordered_fold``).  Running totals
are summed inside each (chunk, key) slice, the slice totals are carried forward along the
chunks of each key (one small row per chunk the key spans), and the two are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, key: str, values: dict[str, Column], pos: str = "_pos",
                   chunk: str = "_chunk", inclusive: bool = False) -> DataFrame:
    """Add, for each name in ``values``, the sum of that value over earlier rows of the same
    key (``inclusive`` adds the row itself).  ``df`` must carry ``pos`` and ``chunk``."""
    names = list(values)
    base = df.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()])
    frame_end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(chunk, key).orderBy(pos).rowsBetween(Window.unboundedPreceding, frame_end)
    local = base.select("*", *[F.coalesce(F.sum(f"_v_{n}").over(inside), F.lit(0)).alias(f"_in_{n}")
                               for n in names])
    slices = base.groupBy(key, chunk).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(key, chunk, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_c_{n}")
                                          for n in names])
    out = local.join(carried, [key, chunk])
    return out.select(*df.columns, *[(F.col(f"_in_{n}") + F.col(f"_c_{n}")).alias(n) for n in names])
