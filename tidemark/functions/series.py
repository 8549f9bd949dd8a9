"""Window specifications for ordered series in a long-format table."""

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Groups of columns to add in sequence. Names that start with an underscore are temporary columns.
Steps = list[dict[str, Column]]


@dataclass(frozen=True)
class Series:
    """The partition keys and ordering column that define a series. Together they must uniquely identify a row.

    Offsets are row-based: "five bars ago" means five rows back, regardless of calendar gaps.

    A window processes each series in a single task. That suits daily data, where one row per day bounds the
    partition size. Use ``operators.long_series`` for series without such a bound.
    """

    keys: tuple[str, ...] = ("symbol",)
    order: str = "ts"

    @property
    def row_key(self) -> list[str]:
        return [*self.keys, self.order]

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        return self.whole.orderBy(self.order)

    @property
    def so_far(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def earlier(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def entire(self) -> WindowSpec:
        """A window over the full partition, like ``whole``, that shares its sort with the ordered windows."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def last(self, n_rows: int) -> WindowSpec:
        """Return a trailing window of ``n_rows`` rows, including the current row."""
        return self.ordered.rowsBetween(1 - n_rows, Window.currentRow)

    def lag(self, col: Column | str, n_rows: int = 1) -> Column:
        return F.lag(col, n_rows).over(self.ordered)

    def lead(self, col: Column | str, n_rows: int = 1) -> Column:
        return F.lead(col, n_rows).over(self.ordered)

    def row_number(self) -> Column:
        return F.row_number().over(self.ordered)

    def fill_forward(self, col: Column | str) -> Column:
        """Return the latest non-null value up to and including the current row."""
        return F.last(col, ignorenulls=True).over(self.so_far)

    def split_by(self, *keys: str) -> "Series":
        """Return a series with extra partition keys. Data partitioned by the original keys needs no new shuffle."""
        return Series((*self.keys, *keys), self.order)


BY_SYMBOL = Series(("symbol",))
BY_BOOK = Series(("book_id",))
