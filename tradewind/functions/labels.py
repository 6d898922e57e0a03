"""Display strings for the key metrics of a bar.

Decimals are rounded half to even (as Python's ``format`` does for stored
decimals) with ``bround``; any null shows as ``N/A``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def _or_na(value: Column, label: Column) -> Column:
    return F.when(value.isNull(), F.lit(NOT_AVAILABLE)).otherwise(label)


def avg_label(avg_price: Column) -> Column:
    """``$`` then the price rounded half to even to 2 places, e.g. 0.125 -> ``$0.12``."""
    return _or_na(avg_price, F.concat(F.lit("$"), F.bround(avg_price, 2).cast("string")))


def change_label(price_change: Column) -> Column:
    """The change rounded half to even to 4 places, e.g. -1.5 -> ``-1.5000``."""
    return _or_na(price_change, F.bround(price_change, 4).cast("string"))


def change_dollar_label(price_change: Column) -> Column:
    """``$`` then the change label, e.g. ``$-1.5000``."""
    return _or_na(price_change, F.concat(F.lit("$"), F.bround(price_change, 4).cast("string")))


def volume_label(total_volume: Column) -> Column:
    """The volume as a plain integer."""
    return _or_na(total_volume, total_volume.cast("string"))


def metric_labels(avg_price: Column, price_change: Column, total_volume: Column) -> list[Column]:
    """The four labels of the key-metrics panel, named as the dashboard shows them."""
    return [avg_label(avg_price).alias("avg_label"),
            change_label(price_change).alias("change_label"),
            change_dollar_label(price_change).alias("change_dollar_label"),
            volume_label(total_volume).alias("volume_label")]
