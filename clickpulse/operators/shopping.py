"""What shoppers look at, leave in their carts and buy.

Event types are compared without surrounding spaces and with A-Z in lower
case.  Rows are reduced to one per user, gap cell and product before they meet
their sessions, so a burst of events costs one row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.config import DEFAULT_GAP_MINUTES, DEFAULT_ZONE
from clickpulse.functions import epoch_seconds, instant_from_epoch, local_date, session_id, week_start
from clickpulse.operators.events import T_COL, valid_events
from clickpulse.operators.sessionize import CELL, START, cell_of, gap_seconds_of, session_cells

VIEW, CART, REMOVE, PURCHASE = "view", "cart", "remove_from_cart", "purchase"
#: A task counts the pairs of so many products with as many others, on average.
PAIR_BLOCK = 1024
#: Tasks that the products are dealt to at most.
MOST_PARTS = 4096


def event_kind() -> Column:
    """``event_type`` without surrounding spaces and with A-Z as a-z."""
    return F.translate(F.trim("event_type"), string.ascii_uppercase, string.ascii_lowercase)


def session_products(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """One row per session and product (null for rows without one): first view and first purchase there.

    Columns ``user_id``, ``_start``, ``product_id``, ``_viewed`` and ``_bought``, times in epoch seconds.
    """
    gap = gap_seconds_of(gap_minutes)
    valid = valid_events(raw).withColumn(T_COL, epoch_seconds("event_time_utc"))
    first = lambda kind: F.min(F.when(event_kind() == kind, F.col(T_COL)))
    per_cell = valid.groupBy("user_id", cell_of(T_COL, gap).alias(CELL), "product_id").agg(first(VIEW).alias("_viewed"), first(PURCHASE).alias("_bought"))
    cells = session_cells(valid.select("user_id", T_COL), gap).select("user_id", CELL, START)
    rows = per_cell.join(cells, ["user_id", CELL])
    return rows.groupBy("user_id", START, "product_id").agg(F.min("_viewed").alias("_viewed"), F.min("_bought").alias("_bought"))


def session_path_length(raw: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Per session, whether it bought something and how many products it viewed before its first purchase.

    Sessions that bought nothing count all products viewed.  A view in the second of the purchase is no longer before it.
    """
    session = Window.partitionBy("user_id", START)
    rows = session_products(raw, gap_minutes).withColumn("_first", F.min("_bought").over(session))
    before = F.col("product_id").isNotNull() & F.col("_viewed").isNotNull() & (F.col("_first").isNull() | (F.col("_viewed") < F.col("_first")))
    found = rows.groupBy("user_id", START).agg(F.max("_first").isNotNull().alias("bought"), F.count(F.when(before, 1)).alias("products_viewed"))
    return found.select(session_id("user_id", START).alias("session_id"), "user_id", "bought", "products_viewed")


def also_viewed_products(raw: DataFrame, top: int = 10, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """For each product, the ``top`` products that share the most sessions with it; ties go to the smaller id.

    The catalogue is cut into parts, one to a task.  The list of a session's
    products goes once to each part that it touches and is paired there with
    the session's products of that part.  All pairs of a product thus arise and
    are counted in one place: however long a session is, its lists are shuffled
    and not its pairs.
    """
    viewed = session_products(raw, gap_minutes).where("_viewed is not null and product_id is not null")
    lists = viewed.groupBy("user_id", START).agg(F.collect_list("product_id").alias("_all"))
    products = raw.agg(F.approx_count_distinct("product_id")).first()[0]
    parts = min(max(-(-products // PAIR_BLOCK) ** 2, int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))), MOST_PARTS)
    part_of = lambda product: F.pmod(F.xxhash64(product), F.lit(parts)).cast("int")
    dealt = lists.select("_all", F.explode(F.array_distinct(F.transform("_all", part_of))).alias("_part")).repartitionById(parts, F.col("_part"))
    own = F.explode(F.filter("_all", lambda product: part_of(product) == F.col("_part")))
    pairs = dealt.select("_part", "_all", own.alias("product_id")).select("_part", "product_id", F.explode("_all").alias("other_product_id"))
    shared = pairs.groupBy("_part", "product_id", "other_product_id").agg(F.count("*").alias("shared_sessions"))
    # A product shares all of its sessions with itself, so that pair comes first and tells their number.
    order = Window.partitionBy("_part", "product_id").orderBy(F.desc("shared_sessions"), F.col("other_product_id") != F.col("product_id"), "other_product_id")
    sessions = F.first("shared_sessions").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    best = shared.select("*", F.row_number().over(order).alias("_place"), sessions.alias("_sessions")).where(F.col("_place") <= top + 1)
    share = (F.col("shared_sessions") / F.col("_sessions")).alias("share")
    return best.where("_place > 1").select("product_id", (F.col("_place") - 1).alias("rank"), "other_product_id", "shared_sessions", share)


def open_carts(events: DataFrame) -> DataFrame:
    """Products still in users' carts: since when, when last put in, and at what price.

    ``events`` are raw rows in any order, repeats included.  A removal or a
    purchase empties the cart of a product, also of what was put in during the same second.
    """
    rows = valid_events(events).withColumn(T_COL, epoch_seconds("event_time_utc")).where("product_id is not null")
    key = ["user_id", "product_id"]
    emptied = rows.where(event_kind().isin(REMOVE, PURCHASE)).groupBy(*key).agg(F.max(T_COL).alias("_out"))
    put = rows.where(event_kind() == CART).groupBy(*key, T_COL).agg(F.max("price").alias("price"))
    left = put.join(emptied, key, "left").where(F.col("_out").isNull() | (F.col(T_COL) > F.col("_out")))
    last = F.max(F.struct(T_COL, "price"))
    found = left.groupBy(*key).agg(F.min(T_COL).alias("_since"), last.alias("_last"))
    return found.select(
        *key,
        instant_from_epoch("_since").alias("carted_since_utc"),
        instant_from_epoch(f"_last.{T_COL}").alias("last_carted_utc"),
        F.col("_last.price").alias("price"),
    )


def category_levels(code: Column) -> Column:
    """All categories that a dotted code lies in: '' for everything, then each part before a dot, then the code."""
    parts = F.split(code, r"\.", -1)
    levels = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "."))
    return F.array_distinct(F.concat(F.array(F.lit("")), F.coalesce(F.when(code.isNotNull(), levels), F.array().cast("array<string>"))))


def sales_by_category(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Weekly units, revenue and buyers at every level of the category tree.

    Every purchase row is one unit.  Rows are summed by full code and user first; only these sums are spread over the levels.
    """
    bought = valid_events(raw).where(event_kind() == PURCHASE)
    week = week_start(local_date(epoch_seconds("event_time_utc"), zone)).alias("week_start_kst")
    sums = F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    per_code = bought.groupBy(week, "category_code", "user_id").agg(F.count("*").alias("units"), F.sum(F.coalesce("price", F.lit(0.0))).alias("revenue"))
    levels = per_code.select("week_start_kst", F.explode(category_levels(F.col("category_code"))).alias("category"), "user_id", "units", "revenue")
    per_user = levels.groupBy("week_start_kst", "category", "user_id").agg(*sums)
    return per_user.groupBy("week_start_kst", "category").agg(*sums, F.count("*").alias("buyers"))
