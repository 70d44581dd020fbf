"""How well moving averages of many lengths foretell the next value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickstats.functions.text import TOTAL_DECIMAL, double_beyond_decimal, exact_decimal
from tickstats.operators.running import check_window, running_stats

#: Positions of a key that one task holds, besides those before them that the longest average needs.
BLOCK_ROWS = 1 << 20


def forecast_errors(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, lengths: Sequence[int], *,
                    block: Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Mean absolute and root mean square error of the average of the last N values as a forecast of the next.

    ``order`` and ``block`` are as in ``running_stats``. The forecast after a key's
    n-th value needs n > N. Returns keys, ``length``, ``n_errors``,
    ``mean_abs_error`` and ``rmse`` for every key and length with an error.

    A key's rows are dealt to blocks of ``block_rows`` positions, each with the rows
    before it that the longest average reaches back to. Running sums of the exact
    decimals in a block are subtracted from each other, so no row holds the values
    of an average, and all lengths share one exchange.
    """
    for n in lengths:
        check_window(n)
    keys, reach = list(keys), max(lengths) + 1
    values = df.select(*keys, *order, F.coalesce(exact_decimal(F.col(value)), F.lit(0)).alias("__value"),
                       F.coalesce(double_beyond_decimal(F.col(value)), F.lit(0.0)).alias("__beyond"))
    placed = running_stats(values, keys, order, "__value", block=block, window=None)
    own = F.floor((F.col("idx") - 1) / block_rows)
    # The last rows before a block go there as well, and from short blocks to several.
    until = F.floor((F.col("idx") - 1 + reach) / block_rows)
    dealt = placed.select(*keys, "idx", "__value", "__beyond", own.alias("__own"), F.explode(F.sequence(own, until)).alias("__part"))
    w = Window.partitionBy(*keys, "__part").orderBy("idx")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    sums = (dealt.withColumn("__sum", F.sum("__value").over(so_far).cast(TOTAL_DECIMAL))
                 .withColumn("__far", F.sum("__beyond").over(so_far)))

    def error(n: int) -> Column:
        """The next value less the average of ``n``, exact until it becomes a double."""
        last = lambda total: F.lag(total, 1).over(w) - F.lag(total, n + 1).over(w)
        exact = F.col("__value") * F.lit(n).cast(DecimalType(len(str(n)), 0)) - last("__sum").cast(TOTAL_DECIMAL)
        return F.when(F.col("idx") > n + 1, (exact.cast("double") + F.col("__beyond") * n - last("__far")) / n)

    errors = F.array(*[F.struct(F.lit(n).cast("long").alias("length"), error(n).alias("error")) for n in lengths])
    listed = sums.withColumn("__errors", errors).filter("__own = __part").select(*keys, F.inline("__errors"))
    return listed.filter("error is not null").groupBy(*keys, "length").agg(
        F.count("*").alias("n_errors"), F.avg(F.abs("error")).alias("mean_abs_error"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
