"""Orders that each customer will place next, from their earlier orders and the shop's season.

The orders of all customers together are forecast first: those of the same days a
year before, scaled by how the shop has grown since. Customers then share them in
proportion to their own orders, of which recent ones count more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantry.functions.columns import distinct_ids
from tenantry.functions.keys import consecutive_ids

#: Days that a forecast covers, and days after which an order counts half as much.
HORIZON, HALF_LIFE = 90, 365
_DAY = 86_400_000_000
_YEAR = 365
#: Weights are summed as whole numbers, so the result does not depend on the order of rows.
_UNIT = 1 << 20


def order_times(orders: DataFrame) -> DataFrame:
    """(customerid, at) of every order that names a customer and a time; at is in microseconds."""
    usable = distinct_ids(orders, "customerid", "ordertimestamp").where("customerid IS NOT NULL AND ordertimestamp IS NOT NULL")
    return usable.select("customerid", F.unix_micros("ordertimestamp").alias("at"))


def expected_total(times: DataFrame, start: int, horizon: int = HORIZON) -> float:
    """Orders in the ``horizon`` days after ``start`` by customers who have ordered by then.

    Without at least a year and ``horizon`` days of orders there is no season yet,
    and the mean rate of the last year, or of as many days as are known, goes on.
    """
    known = (start - times.agg(F.min("at")).first()[0]) / _DAY
    back = min(_YEAR, max(known - _YEAR if known >= _YEAR + horizon else known, horizon))

    def placed(end: float, days: float) -> Column:
        """Orders in the ``days`` days up to ``end`` days before the start."""
        upto = start - int(end * _DAY)
        return F.count_if((F.col("at") > upto - int(days * _DAY)) & (F.col("at") <= upto))

    counted = times.groupBy("customerid").agg(
        placed(0, back).alias("lately"),
        placed(_YEAR, back).alias("before"),
        placed(_YEAR - horizon, horizon).alias("season"),
        placed(0, horizon).alias("recent"),
        (F.min("at") <= start - horizon * _DAY).alias("old"),
    )
    sums = counted.agg(*[F.sum(c).alias(c) for c in ("lately", "before", "season", "recent")], F.sum(F.when(F.col("old"), F.col("recent")).otherwise(0)).alias("again")).first()
    seasonal = known >= _YEAR + horizon and sums.before and sums.season
    total = sums.season * sums.lately / sums.before if seasonal else sums.lately * horizon / back
    # Some of the coming orders are first orders of new customers, as in the days just before.
    return total * sums.again / sums.recent if sums.again else total


def forecast(times: DataFrame, start: int, horizon: int = HORIZON) -> DataFrame:
    """(customerid, expected_orders) in the ``horizon`` days after ``start`` for every customer; ``times`` end there."""
    weight = F.round(_UNIT * F.pow(F.lit(0.5), (start - F.col("at")) / (_DAY * HALF_LIFE))).cast("long")
    weighed = times.groupBy("customerid").agg(F.sum(F.greatest(weight, F.lit(1))).alias("weight"))
    each = expected_total(times, start, horizon) / weighed.agg(F.sum("weight")).first()[0]
    return weighed.select("customerid", (F.col("weight") * F.lit(each)).alias("expected_orders"))


def held_out_figures(times: DataFrame, latest: int, horizon: int = HORIZON) -> DataFrame:
    """One row on how well the last ``horizon`` days are forecast from the orders before them.

    ``total_error`` is how far the forecasts of all customers with earlier orders
    are from their ``orders`` in sum, and ``top_fifth_share`` the share of these
    orders placed by the fifth of customers with the highest forecasts. Both are
    NULL without such orders; without earlier orders there is no row.
    """
    start = latest - horizon * _DAY
    before = times.where(F.col("at") <= start)
    if before.isEmpty():
        return times.sparkSession.createDataFrame([], "customers long, orders long, total_error double, top_fifth_share double")
    placed = times.where(F.col("at") > start).groupBy("customerid").agg(F.count("*").alias("placed"))
    both = forecast(before, start, horizon).join(placed, "customerid", "left").na.fill(0, ["placed"])
    ranked = consecutive_ids(both.withColumn("below", -F.col("expected_orders")), ["below", "customerid"], 1, "place")
    fifth = F.floor(F.lit(before.select("customerid").distinct().count()) / 5)
    sums = ranked.agg(
        F.count("*").alias("customers"),
        F.sum("placed").alias("orders"),
        F.sum("expected_orders").alias("expected"),
        F.sum(F.when(F.col("place") <= fifth, F.col("placed")).otherwise(0)).alias("top"),
    )
    some = F.when(F.col("orders") > 0, F.col("orders"))
    return sums.select("customers", "orders", (F.abs(F.col("expected") - F.col("orders")) / some).alias("total_error"), (F.col("top") / some).alias("top_fifth_share"))
