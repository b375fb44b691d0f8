"""Models refitted as time goes on, without reading old rows again.

The rows that become known on one day are reduced to their moments. Added up from day to
day, these give the least-squares model that was possible before any day.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators.moments import least_squares, moments, together, unpacked

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def models_by_day(
    rows: DataFrame, label: str, features: Sequence[str], keys: Sequence[str] = ("symbol",), date: str = "date", known: str = "known", least_rows: int = 100,
) -> DataFrame:
    """The linear model of each series for every ``date`` in ``rows``, from all rows whose ``known`` date is earlier.

    Returns keys, ``date``, train_count and weights (intercept first, null if the fit is
    singular); dates with fewer than ``least_rows`` earlier rows are left out.
    """
    keys = list(keys)
    daily = moments(rows, [label, *features], [*keys, known]).withColumnRenamed(known, date)
    asked = rows.select(*keys, date).distinct().withColumn("asked", F.lit(True))
    fields = T.StructType([rows.schema[key] for key in (*keys, date)]).add("train_count", "long").add("weights", T.ArrayType(T.DoubleType()))

    def refit(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        total, found = None, []
        days = days.sort_values(date)
        for day, wanted, n, row in zip(days[date], days["asked"], days["n"], range(len(days))):
            if wanted is True and total and total[0] >= least_rows:
                found.append((*key, day, total[0], least_squares(total)))
            if n > 0:
                total = together(total, next(unpacked(days.iloc[row : row + 1])))
        return pd.DataFrame(found, columns=fields.names)

    # One short row for each day of a series: years of them fit one task.
    return daily.join(asked, [*keys, date], "full").groupBy(*keys).applyInPandas(refit, fields)
