"""Who buys, how orders come about, and how many shoppers are online.

All work is done per session or per gap cell, so a user with a large share of
the events costs one row per cell and is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.config import DEFAULT_GAP_MINUTES, DEFAULT_ZONE
from clickpulse.functions import epoch_seconds, fixed_offset_seconds, instant_from_epoch, session_id, wall_clock
from clickpulse.operators.events import T_COL, valid_events, valid_times
from clickpulse.operators.sessionize import LAST, START, gap_seconds_of, session_cells
from clickpulse.operators.shopping import PURCHASE, event_kind, session_products

HOUR = 3600
#: Neighbouring values that are ranked in one task.
RANK_BLOCK = 1 << 16


def purchase_totals(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """One row per buyer: ``_paid_at`` (epoch seconds of the last purchase), ``orders`` (sessions with one) and ``_cents`` spent.

    Prices are added up as decimals, so the order of rows can't change a sum.
    """
    gap = gap_seconds_of(gap_minutes)
    rows = valid_events(raw).withColumn(T_COL, epoch_seconds("event_time_utc"))
    price = F.coalesce(F.col("price").try_cast("decimal(28,8)"), F.lit(0).cast("decimal(28,8)"))
    paid = lambda value: F.when(event_kind() == PURCHASE, value)
    totals = [F.max(paid(F.col(T_COL))).alias("_paid_at"), F.sum(paid(price)).alias("_spent")]
    cells = session_cells(rows, gap, also=totals).where("_paid_at is not null")
    orders = cells.groupBy("user_id", START).agg(F.max("_paid_at").alias("_paid_at"), F.sum("_spent").alias("_spent"))
    cents = (F.round(F.sum("_spent"), 2) * 100).cast("long")
    return orders.groupBy("user_id").agg(F.max("_paid_at").alias("_paid_at"), F.count("*").alias("orders"), cents.alias("_cents"))


def score_starts(values: DataFrame, scores: int) -> DataFrame:
    """The smallest value of each score: rows ``(measure, score, value)``, at most ``scores`` per measure.

    A value's score is 1 plus the whole part of ``scores`` times the share of
    rows of its ``measure`` with a smaller ``value`` (long).  Values are counted
    first, then ranked within blocks of neighbouring values, and the blocks' totals give
    each block's start, so no task sorts all values.
    """
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("n")).withColumn("block", F.floor(F.col("value") / RANK_BLOCK))
    by_measure = Window.partitionBy("measure")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("measure", "block").agg(F.sum("n").alias("rows"))
    before = F.coalesce(F.sum("rows").over(earlier(by_measure.orderBy("block"))), F.lit(0))
    blocks = blocks.select("measure", "block", before.alias("before"), F.sum("rows").over(by_measure).alias("total"))
    within = F.coalesce(F.sum("n").over(earlier(Window.partitionBy("measure", "block").orderBy("value"))), F.lit(0))
    ranked = counts.withColumn("within", within).join(blocks, ["measure", "block"])
    score = (1 + F.floor((F.col("before") + F.col("within")) * scores / F.col("total"))).cast("int")
    return ranked.groupBy("measure", score.alias("score")).agg(F.min("value").alias("value"))


def customer_segments(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Every buyer's last purchase, orders and spending, each scored from 1 to 5 among all buyers.

    Later, more often and more money never score lower, and equal values score
    the same.  Null prices count as 0, zero and negative ones as given.
    """
    buyers = purchase_totals(raw, gap_minutes)
    measures = {"recency": "_paid_at", "frequency": "orders", "money": "_cents"}
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(value).alias("value")) for name, value in measures.items()])
    starts = score_starts(buyers.select(F.explode(values).alias("v")).select("v.*"), 5)
    # At most 15 rows in all, whatever the number of buyers.
    limits = starts.agg(F.collect_list(F.struct("measure", "score", "value")).alias("limits")).scalar()

    def score(name: str) -> Column:
        reached = F.filter("_limits", lambda s: (s["measure"] == name) & (s["value"] <= F.col(measures[name])))
        return F.array_max(F.transform(reached, lambda s: s["score"])).alias(f"{name}_score")

    spent = (F.col("_cents") / 100).alias("spent")
    return buyers.withColumn("_limits", limits).select("user_id", instant_from_epoch("_paid_at").alias("last_purchase_utc"), "orders", spent, *map(score, measures))


def purchase_journeys(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """For each order, the visits, viewed products and time since the user's previous order.

    An order is a session with a purchase.  Its journey runs from the first
    session after the previous order, or the user's first one, up to the order
    itself, however long that takes.  Sessions after the last order belong to no
    journey.  Products count where they were viewed before the order's first purchase.
    """
    products = session_products(raw, gap_minutes)
    sessions = products.groupBy("user_id", START).agg(F.min("_bought").alias("_ordered"))
    by_time = Window.partitionBy("user_id").orderBy(START)
    order = F.when(F.col("_ordered").isNotNull(), F.struct(F.col(START).alias("start"), F.col("_ordered").alias("at")))
    coming = F.min(order).over(by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sessions = sessions.select("user_id", START, coming.alias("_order")).where("_order is not null")
    visits = sessions.groupBy("user_id", "_order").agg(F.count("*").alias("visits"), F.min(START).alias("_since"))
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("_order")).cast("long")
    visits = visits.withColumn("order_no", number)
    viewed = products.where("product_id is not null and _viewed is not null").join(sessions, ["user_id", START]).where("_viewed < _order.at")
    viewed = viewed.groupBy("user_id", "_order", "product_id").agg(F.lit(1)).groupBy("user_id", "_order").agg(F.count("*").alias("_products"))
    return visits.join(viewed, ["user_id", "_order"], "left").select(
        session_id("user_id", "_order.start").alias("session_id"),
        "user_id",
        "order_no",
        "visits",
        instant_from_epoch("_since").alias("started_utc"),
        instant_from_epoch("_order.at").alias("ordered_utc"),
        (F.col("_order.at") - F.col("_since")).alias("seconds_to_order"),
        F.coalesce("_products", F.lit(0)).cast("long").alias("products_viewed"),
    )


def shoppers_online(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per clock hour, the most users online in the same second, the first such second, and all users online.

    A user is online from the first to the last second of a session, both
    included.  Sessions are cut at full hours and reduced to comings and goings
    per second, so an hour has at most 3,600 rows to add up.  ``zone`` is a fixed offset.
    """
    offset = fixed_offset_seconds(zone)
    if offset is None:
        raise ValueError(f"clock hours need a fixed offset such as '+09:00', got {zone!r}")
    hour = lambda t: F.floor((F.col(t) + offset) / HOUR)
    cells = session_cells(valid_times(raw), gap_seconds_of(gap_minutes))
    sessions = cells.groupBy("user_id", START).agg(F.max(LAST).alias("_end"))
    left = F.lag("_end").over(Window.partitionBy("user_id").orderBy(START))
    sessions = sessions.withColumn("_left", left).select(START, "_end", hour("_left").alias("_before"), F.explode(F.sequence(hour(START), hour("_end"))).alias("_hour"))
    begins = F.col("_hour") * HOUR - offset
    # A user counts once an hour: with the first session that reaches into it.
    new = (F.col("_before").isNull() | (F.col("_before") < F.col("_hour"))).cast("long")
    comes = F.struct(F.greatest(START, begins).alias("at"), F.lit(1).alias("step"), new.alias("new"))
    goes = F.struct((F.col("_end") + 1).alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("new"))
    edges = sessions.select("_hour", F.explode(F.array(comes, goes)).alias("e")).where(F.col("e.at") < begins + HOUR)
    seconds = edges.groupBy("_hour", F.col("e.at").alias("at")).agg(F.sum("e.step").alias("step"), F.sum("e.new").alias("new"))
    online = F.sum("step").over(Window.partitionBy("_hour").orderBy("at"))
    peak = F.max(F.struct("online", (-F.col("at")).alias("at")))
    hours = seconds.withColumn("online", online).groupBy("_hour").agg(peak.alias("peak"), F.sum("new").alias("shoppers"))
    return hours.select(
        wall_clock(begins, zone).alias("hour_start_kst"),
        F.col("peak.online").alias("peak_shoppers"),
        wall_clock(-F.col("peak.at"), zone).alias("peak_at_kst"),
        "shoppers",
    )
