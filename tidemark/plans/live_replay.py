"""What momentum would have held live, when the day's candle and those before it were still changing.

Backtests size a day by its final return.  A live run sees interim candles, and perhaps lacks the day before.
This replays every fetch of an unfinished day with the candles known at that moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.allocation import alloc_dead_zone
from tidemark.functions.columns import rel_change
from tidemark.operators.windows import lead
from tidemark.plans.candle_features import with_returns
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.backfill import DAY_MICROS
from tidemark.sources.candles import PRICE_COLUMNS, latest_fetch
from tidemark.spec import CANDLES


def momentum_live_replay(classified: DataFrame) -> DataFrame:
    """Live and final return and allocation for each ``market``, ``date_kst`` and ``fetched_at`` of an interim candle.

    ``classified`` are landed rows as :func:`tidemark.sources.candles.classify` returns them.  The live return is
    the day's close over that of the latest earlier day, both as known at ``fetched_at``; later fetches never
    change it.  It is null without an earlier day or with a close of 0 there, and so is the allocation.
    """
    ensure_checkpoint_dir(classified.sparkSession)
    valid = classified.where("reason is null").select("market", "date_kst", "fetched_at", "page_id", "position", "reason", *PRICE_COLUMNS).checkpoint()
    close = F.max(F.struct("page_id", -F.col("position"), "close"))["close"].alias("close")
    versions = valid.groupBy("market", "date_kst", "fetched_at").agg(close)
    over = (F.unix_date("date_kst") + 1).cast("long") * DAY_MICROS
    interim = versions.where(F.unix_micros("fetched_at") < over)

    # the latest earlier day known then; a market's days fit in one array, which the calendar bounds
    seen = versions.groupBy("market", "date_kst").agg(F.min("fetched_at").alias("since"))
    seen = seen.groupBy("market").agg(F.collect_list(F.struct("date_kst", "since")).alias("days"))
    known = F.filter("days", lambda d: (d["date_kst"] < F.col("date_kst")) & (d["since"] <= F.col("fetched_at")))
    before = F.array_max(F.transform(known, lambda d: d["date_kst"])).alias("before")
    asked = interim.join(seen, "market").select("market", "date_kst", "fetched_at", "close", before)

    # its close as of then: versions and questions of a day in order of time
    own = F.lit(None).cast("date").alias("asked_by"), F.lit(None).cast("double").alias("own_close")
    told = versions.select("market", F.col("date_kst").alias("day"), "fetched_at", F.col("close").alias("then"), *own)
    ask = asked.select("market", F.col("before").alias("day"), "fetched_at", F.lit(None).cast("double").alias("then"), F.col("date_kst").alias("asked_by"), F.col("close").alias("own_close"))
    until = Window.partitionBy("market", "day").orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answered = told.unionByName(ask).withColumn("then", F.last("then", True).over(until)).where("asked_by is not null")
    live = answered.select("market", F.col("asked_by").alias("date_kst"), "fetched_at", rel_change("own_close", "then").alias("live_ret"))

    final = with_returns(latest_fetch(valid)).select("market", "date_kst", F.col("ret_1").alias("final_ret"), lead(CANDLES, "ret_1").alias("bench_next"))
    return live.join(final, ["market", "date_kst"]).select(
        "market", "date_kst", "fetched_at", "live_ret", "final_ret", "bench_next",
        alloc_dead_zone("live_ret").alias("live_allocation"), alloc_dead_zone("final_ret").alias("final_allocation"),
    )
