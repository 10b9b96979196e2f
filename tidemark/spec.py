"""Series specification: which columns key a series and which column orders it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class SeriesSpec:
    """Keys of a series and its ordering column; together they must be unique per row."""

    keys: tuple[str, ...]
    order: str

    def window(self) -> WindowSpec:
        """Rows of one series in time order."""
        return Window.partitionBy(*self.keys).orderBy(self.order)

    def trailing(self, n: int) -> WindowSpec:
        """The row and the n - 1 rows before it (rows, never calendar days)."""
        return self.window().rowsBetween(-(n - 1), 0)

    def cumulative(self) -> WindowSpec:
        """All rows of the series up to and including the current one."""
        return self.window().rowsBetween(Window.unboundedPreceding, 0)

    def whole(self) -> WindowSpec:
        """All rows of the series, for per-series statistics attached to every row."""
        return Window.partitionBy(*self.keys)

    @property
    def cols(self) -> list[str]:
        return [*self.keys, self.order]


CANDLES = SeriesSpec(("market",), "date_kst")
FACTORS = SeriesSpec(("series",), "date_id")
