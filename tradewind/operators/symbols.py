"""The symbol selector: available defaults first, then the other symbols.

Defaults and the excluded exchange name are parameters (a handful of symbols),
so they are literal lists; the available symbols come from the data and are
only ever filtered and numbered on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.ordering import positions, prefix_chunk

# The dashboard's preferred symbols, in display order, and the bare exchange
# name that is never offered on its own.
DEFAULT_SYMBOLS = ("IC MARKETS:1", "BINANCE:BTCUSDT", "AAPL")
EXCLUDED_SYMBOL = "BINANCE"


def unique_in_order(symbols: Sequence[str]) -> list[str]:
    """The list without repeats, each symbol at its first place."""
    return list(dict.fromkeys(symbols))


def preferred_symbols(available: DataFrame, defaults: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """(position, symbol) of the defaults that are available, numbered 1.. in defaults order."""
    wanted = unique_in_order(defaults)
    spark = available.sparkSession
    listed = spark.createDataFrame([(i, s) for i, s in enumerate(wanted)], "rank int, symbol string")
    present = available.filter(F.col("symbol").isin(wanted)).select("symbol").distinct()
    kept = listed.join(present, "symbol", "left_semi")
    # At most len(defaults) rows, so one ordered window is fine here.
    by_rank = Window.orderBy("rank")
    return kept.select(F.row_number().over(by_rank).cast("int").alias("position"), "symbol")


def other_symbols(available: DataFrame, defaults: Sequence[str] = DEFAULT_SYMBOLS,
                  excluded: str | None = EXCLUDED_SYMBOL) -> DataFrame:
    """(position, symbol) of available symbols that are not defaults nor ``excluded``, by byte order."""
    keep = ~F.col("symbol").isin(unique_in_order(defaults))
    if excluded is not None:
        keep = keep & (F.col("symbol") != F.lit(excluded))
    others = available.filter(keep).select("symbol")
    numbered = positions(others, group=[], order=["symbol"], chunk=prefix_chunk("symbol"), name="position")
    return numbered.select(F.col("position").cast("int").alias("position"), "symbol")


def symbol_list(available: DataFrame, defaults: Sequence[str] = DEFAULT_SYMBOLS,
                excluded: str | None = EXCLUDED_SYMBOL) -> DataFrame:
    """Preferred symbols, then, only when a default is missing, the other symbols numbered on."""
    preferred = preferred_symbols(available, defaults)
    n_preferred = preferred.select(F.count(F.lit(1))).scalar()
    n_defaults = len(unique_in_order(defaults))
    others = (other_symbols(available, defaults, excluded)
              .filter(n_preferred < F.lit(n_defaults))
              .select((F.col("position") + n_preferred).cast("int").alias("position"), "symbol"))
    return preferred.unionByName(others)


def default_symbol(available: DataFrame, defaults: Sequence[str] = DEFAULT_SYMBOLS,
                   excluded: str | None = EXCLUDED_SYMBOL) -> DataFrame:
    """The head of the symbol list (no row when the list is empty)."""
    return symbol_list(available, defaults, excluded).filter(F.col("position") == 1).select("symbol")
