"""Plan the page requests that complete the candle history.

A day is open when its market has no candle for it, or only an interim one, fetched before the day
was over.  One request returns the candles of 200 calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_DAYS = 200
DAY_MICROS = 24 * 3600 * 1_000_000


def open_days(candles: DataFrame) -> DataFrame:
    """``market`` and ``day`` for candles with ``market``, ``date_kst`` and ``fetched_at``.

    Days before a market's first candle and after its last one are not open.  A day of the exchange ends
    at 00:00 UTC of the next date.
    """
    before = F.lag("date_kst").over(Window.partitionBy("market").orderBy("date_kst"))
    missing = F.when(F.datediff("date_kst", before) > 1, F.sequence(F.date_add(before, 1), F.date_sub("date_kst", 1)))
    over = (F.unix_date("date_kst") + 1).cast("long") * DAY_MICROS
    interim = F.when(F.unix_micros("fetched_at") < over, F.array("date_kst"))
    none = F.array().cast("array<date>")
    both = candles.select("market", F.concat(F.coalesce(missing, none), F.coalesce(interim, none)).alias("days"))
    return both.select("market", F.explode("days").alias("day"))


def plan_requests(days: DataFrame) -> DataFrame:
    """The fewest requests that cover all open days, from each market's latest one backwards.

    Returns ``market``, ``requested_to`` (start of the day after the last one covered), ``n_days``,
    ``first_day`` and ``last_day``.  A market's days are gathered in one array, which the calendar bounds.
    """
    done = F.array().cast("array<struct<last_day:date,first_day:date,n_days:bigint>>")
    no_day = F.lit(None).cast("date")

    def state(last: Column, first: Column, n: Column, requests: Column) -> Column:
        return F.struct(last.alias("last_day"), first.alias("first_day"), n.alias("n_days"), requests.alias("done"))

    def closed(s: Column) -> Column:
        return F.array_append(s["done"], F.struct(s["last_day"], s["first_day"], s["n_days"]))

    def step(s: Column, day: Column) -> Column:
        covered = F.datediff(s["last_day"], day) < PAGE_DAYS
        earlier = F.when(s["n_days"] > 0, closed(s)).otherwise(s["done"])
        return F.when(covered, state(s["last_day"], day, s["n_days"] + 1, s["done"])).otherwise(
            state(day, day, F.lit(1).cast("long"), earlier)
        )

    latest_first = days.distinct().groupBy("market").agg(F.sort_array(F.collect_list("day"), asc=False).alias("days"))
    requests = F.aggregate("days", state(no_day, no_day, F.lit(0).cast("long"), done), step, closed)
    return latest_first.select("market", F.explode(requests).alias("r")).select(
        "market",
        F.date_format(F.date_add("r.last_day", 1), "yyyy-MM-dd'T00:00:00+09:00'").alias("requested_to"),
        "r.n_days",
        "r.first_day",
        "r.last_day",
    )
