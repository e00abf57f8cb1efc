"""Exact percentiles for groups of any size.

Rows are aggregated to one per distinct value before the first shuffle, and values are ranked block
by block, so no task holds a whole group. Percentile P of n values is the one at the 0-based
ascending position ``floor(P * (n - 1) / 100)``. This differs from both Spark's ``percentile``,
which interpolates, and ``percentile_disc``: for 1 to 10, P95 is 9 here, versus 9.55 and 10
respectively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from streamgauge.functions.numbers import as_column, integer_divide
from streamgauge.operators.ordered import key_total, with_running_aggregates, sum_before

REPORTED_PERCENTILES = (50, 95, 99)


def lower_position(count: Column | str, percent: int, scale: int = 100) -> Column:
    """Return the 0-based index of quantile ``percent / scale`` among ``count`` ascending values."""
    return integer_divide((as_column(count) - 1) * percent, scale)


class Distribution:
    """The distribution of one column per key.

    Its methods return aggregate expressions, which :meth:`summarize` evaluates together::

        latencies = Distribution.of(sales, ["region"], "latency_ms")
        latencies.summarize(records=latencies.count(), p99_ms=latencies.percentile(99))
    """

    def __init__(
        self, histogram: DataFrame, keys: Sequence[str], value: str, weight: str
    ):
        """Wrap a histogram with one row per key and non-null value.

        It may have additional columns, which measures can aggregate along with the distribution.
        """
        self._keys = list(keys)
        self._histogram = histogram.withColumnsRenamed(
            {value: "_value", weight: "_weight"}
        )
        self.value = col("_value")
        self.size = col("_size")
        self._weight = col("_weight")

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
    ) -> Distribution:
        """Build the distribution of the non-null values, optionally weighted by ``weight``."""
        total_weight = F.sum(weight) if weight else F.count("*")
        non_null_df = df.filter(col(value).isNotNull())
        histogram = non_null_df.groupBy(*keys, value).agg(total_weight.alias("_weight"))
        return cls(histogram, keys, value, "_weight")

    def summarize(self, **measures: Column) -> DataFrame:
        """Return one row per key with the given measures."""
        ranked = with_running_aggregates(
            self._histogram,
            self._keys,
            ["_value"],
            _below=sum_before(self._weight),
            _size=key_total(self._weight),
        )
        return ranked.groupBy(*self._keys).agg(
            *(m.alias(name) for name, m in measures.items())
        )

    def count(self, condition: Column | None = None) -> Column:
        """Count all values, or only those that meet a condition on :attr:`value`."""
        if condition is None:
            return F.sum(self._weight)
        return F.sum(when(condition, self._weight).otherwise(0))

    def total(self) -> Column:
        """Return the sum of the values. Integer sums are exact regardless of row order."""
        if self._histogram.schema["_value"].dataType.typeName() == "double":
            return F.sum(self.value * self._weight)
        return F.sum(
            self.value.cast("decimal(19,0)") * self._weight.cast("decimal(18,0)")
        )

    def mean(self) -> Column:
        """Return the mean of the values."""
        return self.total().cast("double") / self.count()

    def least(self) -> Column:
        """Return the minimum value."""
        return F.min(self.value)

    def greatest(self) -> Column:
        """Return the maximum value."""
        return F.max(self.value)

    def at(self, position: Column) -> Column:
        """Return the value at a 0-based ascending position, which may reference :attr:`size`."""
        return F.max(when(col("_below") <= position, self.value))

    def percentile(self, percent: int) -> Column:
        """Return the exact percentile."""
        return self.at(lower_position(self.size, percent))

    def percentiles(
        self, percents: Sequence[int] = REPORTED_PERCENTILES, name: str = "p{}_ms"
    ) -> dict[str, Column]:
        """Return several percentiles, named using the format string ``name``."""
        return {name.format(percent): self.percentile(percent) for percent in percents}
