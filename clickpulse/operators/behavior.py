"""User behaviour: development samples, automated-user flags and a learned session gap."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.config import DEFAULT_GAP_MINUTES, DEFAULT_ZONE
from clickpulse.functions import wall_clock
from clickpulse.operators.events import T_COL, valid_times
from clickpulse.operators.sessionize import (
    COUNT,
    FIRST,
    LAST,
    START,
    distinct_times_with_previous,
    gap_seconds_of,
    session_cells,
    sessionize,
)


# Users are spread over this many buckets; a sample takes whole buckets.
HASH_BUCKETS = 65_536


def sample_users(
    raw: DataFrame,
    fraction: float = 0.01,
    seed: int = 42,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Every sessionized row of a seeded, activity-independent sample of users.

    A seeded hash of their id puts each user into one of ``HASH_BUCKETS``
    buckets.  The sample takes buckets in order until it holds the wanted
    ``fraction`` of all users, so it misses the size by less than one bucket's
    users, at any number of users.  Rows are cut to the chosen users *before*
    sessionizing, which is exact because sessions never span users.
    """
    if not 0 < fraction < 1:
        raise ValueError("fraction must lie strictly between 0 and 1")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(HASH_BUCKETS))
    users = valid_times(raw).select("user_id").distinct().withColumn("_bucket", bucket)
    # One row per bucket at most, so the running total is small however many users there are.
    sizes = users.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")
    total = F.sum("_n").over(Window.partitionBy())
    taken = sizes.select("_bucket", (before < fraction * total).alias("_in")).where("_in")
    rows = raw.where(bucket <= taken.agg(F.max("_bucket")).scalar())
    return sessionize(rows, gap_minutes, zone)


def bot_user_flags(
    raw: DataFrame,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    max_events_per_active_minute: float = 20.0,
    max_tie_share: float = 0.5,
    max_events_per_second: int = 10,
    min_events: int = 50,
) -> DataFrame:
    """Per-user burst, tie and session-shape features, with a likely-automated flag.

    Features come from the distinct (user, second) table and the session cells,
    both partial-aggregated, so a bot holding a large share of all rows costs
    no more than any other user.  A user is flagged when it has at least
    ``min_events`` valid rows and any of: more than
    ``max_events_per_active_minute`` rows per minute it is active, more than
    ``max_tie_share`` of its rows sharing their second with another, or more
    than ``max_events_per_second`` rows in one second.
    """
    gap = gap_seconds_of(gap_minutes)
    times = valid_times(raw)
    per_second = times.groupBy("user_id", T_COL).agg(F.count(F.lit(1)).alias(COUNT))
    seconds = per_second.groupBy("user_id").agg(
        F.sum(COUNT).cast("long").alias("events"),
        F.count(F.lit(1)).alias("distinct_seconds"),
        F.sum(F.when(F.col(COUNT) > 1, F.col(COUNT)).otherwise(0)).cast("long").alias("tied_events"),
        F.max(COUNT).cast("long").alias("max_events_per_second"),
        F.count_distinct(F.floor(F.col(T_COL) / 60)).alias("active_minutes"),
    )
    cells = session_cells(times, gap)
    shape = (
        cells.groupBy("user_id", START)
        .agg(F.sum(COUNT).alias("_events"), (F.max(LAST) - F.min(FIRST)).alias("_duration"))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg("_events").alias("avg_events_per_session"),
            F.max("_events").cast("long").alias("max_events_per_session"),
            F.avg("_duration").alias("avg_session_seconds"),
        )
    )
    feats = seconds.join(shape, "user_id", "inner")
    rate = (F.col("events") / F.col("active_minutes")).cast("double")
    tie_share = (F.col("tied_events") / F.col("events")).cast("double")
    enough = F.col("events") >= F.lit(min_events)
    burst = enough & (rate > F.lit(max_events_per_active_minute))
    ties = enough & (tie_share > F.lit(max_tie_share))
    spike = enough & (F.col("max_events_per_second") > F.lit(max_events_per_second))
    reasons = F.concat_ws(
        ",",
        F.when(burst, F.lit("burst_rate")),
        F.when(ties, F.lit("ties")),
        F.when(spike, F.lit("per_second_spike")),
    )
    return feats.select(
        "user_id",
        "events",
        "sessions",
        "active_minutes",
        rate.alias("events_per_active_minute"),
        tie_share.alias("tie_share"),
        "max_events_per_second",
        "avg_events_per_session",
        "max_events_per_session",
        "avg_session_seconds",
        (burst | ties | spike).alias("is_bot"),
        reasons.alias("reasons"),
    )


def gap_quantiles_by_hour(
    raw: DataFrame, zone: str = DEFAULT_ZONE, gap_minutes: int = DEFAULT_GAP_MINUTES, accuracy: int = 10_000
) -> DataFrame:
    """Inter-event gap quantiles per local hour of day, to see whether one gap suits day and night.

    Gaps are between a user's consecutive distinct seconds, attributed to the
    local hour of the later event.  Quantiles come from a bounded sketch
    (``percentile_approx``; rank error at most one in ``accuracy``), so no
    hour's gaps are ever collected in one place; ``share_over_gap`` is exact.
    """
    gap = gap_seconds_of(gap_minutes)
    d = distinct_times_with_previous(raw).where(F.col("_prev").isNotNull())
    gaps = d.select(
        F.hour(wall_clock(T_COL, zone)).alias("hour_kst"),
        (F.col(T_COL) - F.col("_prev")).alias("gap"),
    )
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    return gaps.groupBy("hour_kst").agg(
        F.count(F.lit(1)).alias("gaps"),
        q[0].cast("long").alias("p50_seconds"),
        q[1].cast("long").alias("p90_seconds"),
        q[2].cast("long").alias("p99_seconds"),
        (F.count(F.when(F.col("gap") >= F.lit(gap), 1)) / F.count(F.lit(1))).cast("double").alias("share_over_gap"),
    )


# Width, in decades, of the bins of the log10-gap histogram used to fit the session gap.
GAP_BIN_WIDTH = 0.05


def _fit_two_gaussians(centers: np.ndarray, weights: np.ndarray, iterations: int = 200):
    """EM fit of a two-component Gaussian mixture to a weighted 1-D sample."""
    total = weights.sum()
    order = np.argsort(centers)
    cum = np.cumsum(weights[order]) / total
    lo = centers[order][np.searchsorted(cum, 0.25)]
    hi = centers[order][np.searchsorted(cum, 0.9)]
    mu = np.array([lo, hi], dtype=float)
    sd = np.array([0.5, 0.5])
    pi = np.array([0.5, 0.5])
    for _ in range(iterations):
        dens = np.stack(
            [pi[k] * np.exp(-0.5 * ((centers - mu[k]) / sd[k]) ** 2) / (sd[k] * math.sqrt(2 * math.pi)) for k in range(2)]
        )
        resp = dens / np.maximum(dens.sum(axis=0), 1e-300)
        nk = (resp * weights).sum(axis=1)
        pi = nk / nk.sum()
        mu = (resp * weights * centers).sum(axis=1) / np.maximum(nk, 1e-300)
        var = (resp * weights * (centers - mu[:, None]) ** 2).sum(axis=1) / np.maximum(nk, 1e-300)
        sd = np.sqrt(np.maximum(var, (GAP_BIN_WIDTH / 2) ** 2))
    if mu[0] > mu[1]:
        mu, sd, pi = mu[::-1], sd[::-1], pi[::-1]
    return mu, sd, pi


def _crossing(mu, sd, pi) -> float:
    """Point between the two means where the weighted component densities are equal."""
    grid = np.linspace(mu[0], mu[1], 2001)
    d0 = pi[0] * np.exp(-0.5 * ((grid - mu[0]) / sd[0]) ** 2) / sd[0]
    d1 = pi[1] * np.exp(-0.5 * ((grid - mu[1]) / sd[1]) ** 2) / sd[1]
    above = np.nonzero(d1 >= d0)[0]
    return float(grid[above[0]]) if len(above) else float((mu[0] + mu[1]) / 2)


GAP_FIT_SCHEMA = T.StructType(
    [
        T.StructField("gaps", T.LongType()),
        T.StructField("within_mean_seconds", T.DoubleType()),
        T.StructField("between_mean_seconds", T.DoubleType()),
        T.StructField("within_share", T.DoubleType()),
        T.StructField("threshold_seconds", T.LongType()),
        T.StructField("threshold_minutes", T.IntegerType()),
        T.StructField("share_above_threshold", T.DoubleType()),
    ]
)


def gap_threshold_fit(raw: DataFrame) -> DataFrame:
    """Learn a session gap from the distribution of users' inter-event gaps.

    Gaps between a user's consecutive distinct seconds are binned on a log10
    scale by a distributed aggregate; only the histogram reaches the driver
    (twenty bins for each power of ten seconds).  A two-component Gaussian mixture on
    log-gaps separates within-session from between-session gaps, and the
    threshold is where the two weighted components cross.
    """
    spark = raw.sparkSession
    d = distinct_times_with_previous(raw).where(F.col("_prev").isNotNull())
    gaps = d.select((F.col(T_COL) - F.col("_prev")).alias("gap"))
    binned = gaps.select(F.floor(F.log10("gap") / GAP_BIN_WIDTH).alias("bin"))
    hist = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n")).orderBy("bin").collect()
    return _gap_fit_frame(spark, hist)


def _gap_fit_frame(spark: SparkSession, hist) -> DataFrame:
    if not hist:
        return spark.createDataFrame([], GAP_FIT_SCHEMA)
    centers = np.array([(r["bin"] + 0.5) * GAP_BIN_WIDTH for r in hist])
    weights = np.array([float(r["n"]) for r in hist])
    total = int(weights.sum())
    if len(hist) < 2:
        t = float(10 ** centers[0])
        row = (total, t, t, 1.0, int(math.ceil(t)), max(1, int(math.ceil(t / 60))), 0.0)
        return spark.createDataFrame([row], GAP_FIT_SCHEMA)
    mu, sd, pi = _fit_two_gaussians(centers, weights)
    cut = _crossing(mu, sd, pi)
    threshold = int(math.ceil(10**cut))
    above = float(weights[centers >= cut].sum() / weights.sum())
    row = (
        total,
        float(10 ** mu[0]),
        float(10 ** mu[1]),
        float(pi[0]),
        threshold,
        max(1, int(math.ceil(threshold / 60))),
        above,
    )
    return spark.createDataFrame([row], GAP_FIT_SCHEMA)
