"""Each user's chance to buy in the coming week, learned from earlier weeks.

One row per user and day holds what the user did.  For a day to score from, all
earlier days sum up to features; for past days, the week that followed gives
the answers to learn from.  No row from that day on takes part in a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import DEFAULT_ZONE
from clickpulse.functions import epoch_seconds, local_date
from clickpulse.operators.events import valid_events
from clickpulse.operators.shopping import CART, PURCHASE, REMOVE, VIEW, event_kind

#: The last days that counts are made over; the longest covers a month.
SPANS = (1, 3, 7, 14, 28)
WEEK = 7
KINDS = {"views": VIEW, "carts": CART, "removals": REMOVE, "purchases": PURCHASE}


def daily_behaviour(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Events of each kind per user and local day."""
    day = local_date(epoch_seconds("event_time_utc"), zone).alias("day")
    counts = [F.count(F.when(event_kind() == kind, 1)).alias(name) for name, kind in KINDS.items()]
    return valid_events(raw).groupBy("user_id", day).agg(F.count("*").alias("events"), *counts)


def features(days: DataFrame, starts: list[dt.date]) -> tuple[DataFrame, list[str]]:
    """One row per start and user seen before it, with what the user did until then; and the features' names.

    ``bought`` is 1 if the user buys in the week from the start on.
    """
    rows = days.select("*", F.explode(F.array(*[F.lit(d) for d in starts])).alias("start"))
    age = F.datediff("start", "day")  # 1 for the day before the start
    rows = rows.withColumn("age", age).where(F.col("age") > -WEEK)
    past = F.col("age") > 0
    made = {"recency": F.log1p(F.min(F.when(past, F.col("age")))), "tenure": F.log1p(F.max(F.when(past, F.col("age"))))}
    made["since_purchase"] = F.log1p(F.coalesce(F.min(F.when(past & (F.col("purchases") > 0), F.col("age"))), F.lit(365)))
    for span in SPANS:
        within = past & (F.col("age") <= span)
        made[f"days_{span}"] = F.log1p(F.count(F.when(within, 1)))
        for name in KINDS:
            made[f"{name}_{span}"] = F.log1p(F.sum(F.when(within, F.col(name)).otherwise(0)))
    bought = F.max(F.when(~past & (F.col("purchases") > 0), 1).otherwise(0)).alias("bought")
    found = rows.groupBy("start", "user_id").agg(bought, *[made[name].cast("double").alias(name) for name in made])
    return found.where("recency is not null"), list(made)


def purchase_propensity(raw: DataFrame, start: dt.date, weeks: int = 3, zone: str = DEFAULT_ZONE) -> DataFrame:
    """``(user_id, score)``: the chance that each user seen before ``start`` buys in the week from then on.

    Learned from the ``weeks`` weeks before ``start`` and given to six places,
    as sums in another order may differ in the last ones.  Without a purchase in
    them every score is 0.
    """
    known = daily_behaviour(raw, zone).where(F.col("day") < F.lit(start))
    past, names = features(known, [start - dt.timedelta(days=WEEK * n) for n in range(1, weeks + 1)])
    now, _ = features(known, [start])
    if past.where("bought = 1").isEmpty():
        return now.select("user_id", F.lit(0.0).alias("score"))
    vector = VectorAssembler(inputCols=names, outputCol="features")
    model = LogisticRegression(labelCol="bought", regParam=1e-3, maxIter=50).fit(vector.transform(past))
    return model.transform(vector.transform(now)).select("user_id", F.round(vector_to_array("probability")[1], 6).alias("score"))
