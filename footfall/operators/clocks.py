"""Clock errors of probes, from devices that several probes hear at once.

Where two probes often hear a device in the same second, the difference
between their times for it is nearly always the difference of their clocks.
All pairs of probes give a network of such differences, and the errors are
the values that fit it best.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from footfall.functions.buckets import bucket_start, marked_spans, span_mark
from footfall.operators.zones import one_spelling

MINUTE, HOUR = 60, 3600


def clock_differences(pings: DataFrame, reach: int = 60) -> DataFrame:
    """How often two probes hear a device so many seconds apart: ``probe_a, probe_b, seconds, num``.

    ``seconds`` is the time of ``probe_b`` minus that of ``probe_a``, at most
    ``reach`` either way. The pings are shuffled once, by device and hour;
    those at the start of an hour are also in the one before. There they are
    reduced to a row per probe and minute, which meets those of the same
    minute and the next ones within reach.
    """
    ahead = -(-reach // MINUTE) * MINUTE
    minute = bucket_start("time", MINUTE, 0)
    hours = F.array_distinct(F.array(bucket_start("time", HOUR, 0), bucket_start(minute - ahead, HOUR, 0)))
    heard = one_spelling(pings).where("tanzhen_id is not null").select("tanzhen_id", "mac", "time", F.explode(hours).alias("hour"))
    marks = heard.repartition("mac", "hour").groupBy("mac", "hour", "tanzhen_id", minute.alias("minute")).agg(
        F.bit_or(span_mark("time", 1, MINUTE)).alias("marks")
    )
    minutes = marks.select("mac", "hour", "tanzhen_id", "minute", marked_spans("marks", "minute", 1, MINUTE).alias("times"))
    soon = Window.partitionBy("mac", "hour").orderBy("minute").rangeBetween(0, ahead)
    near = F.collect_list(F.struct("tanzhen_id", "minute", "times")).over(soon).alias("near")
    own = minutes.select("*", near).where(F.col("hour") == bucket_start("minute", HOUR, 0))
    met = own.select("tanzhen_id", "minute", "times", F.explode("near").alias("other"))
    # Within a minute, each of two probes meets the other: one of them counts.
    is_first = F.col("tanzhen_id") < F.col("other.tanzhen_id")
    later = (F.col("other.minute") > F.col("minute")) & (F.col("tanzhen_id") != F.col("other.tanzhen_id"))
    met = met.where(later | ((F.col("other.minute") == F.col("minute")) & is_first))
    times = met.select("tanzhen_id", "other", F.explode("times").alias("time"))
    times = times.select("tanzhen_id", "other.tanzhen_id", "time", F.explode("other.times").alias("then")).toDF("here", "there", "time", "then")
    wait = F.col("then") - F.col("time")
    seconds = F.when(F.col("here") < F.col("there"), wait).otherwise(-wait)
    pairs = times.where(F.abs(wait) <= reach)
    return pairs.groupBy(F.least("here", "there").alias("probe_a"), F.greatest("here", "there").alias("probe_b"), seconds.alias("seconds")).agg(
        F.count(F.lit(1)).alias("num")
    )


def clock_peaks(differences: DataFrame, min_num: int = 20) -> DataFrame:
    """The most frequent difference of each pair of probes: ``probe_a, probe_b, seconds, weight``.

    ``weight`` is how far it stands out from the pair's mean over all
    differences, in standard deviations of a random count. Pairs whose most
    frequent difference occurs fewer than ``min_num`` times are left out.
    """
    best = F.max(F.struct("num", (-F.abs("seconds")).alias("closeness"), "seconds"))
    pairs = differences.groupBy("probe_a", "probe_b").agg(best.alias("best"), F.avg("num").alias("mean"))
    weight = (F.col("best.num") - F.col("mean")) / F.sqrt("mean")
    return pairs.where(F.col("best.num") >= min_num).select("probe_a", "probe_b", F.col("best.seconds").alias("seconds"), weight.alias("weight"))


def fit_offsets(probes: Sequence[str], peaks: Sequence[Row], rounds: int = 20) -> dict[str, float]:
    """Errors, with mean 0, whose differences fit ``peaks`` best.

    Least squares, repeated with less weight for pairs that don't fit: a pair
    of probes that rarely hear a device together may have a wrong peak.
    """
    place = {p: i for i, p in enumerate(probes)}
    design, seconds = np.zeros((len(peaks), len(place))), np.array([float(r["seconds"]) for r in peaks])
    for i, r in enumerate(peaks):
        design[i, place[r["probe_b"]]], design[i, place[r["probe_a"]]] = 1, -1
    weights = known = np.array([float(r["weight"]) for r in peaks]).clip(0)
    errors = np.zeros(len(place))
    for _ in range(rounds):
        # The solution of least length has mean 0 within linked probes.
        root = np.sqrt(weights)
        errors = np.linalg.lstsq(design * root[:, None], seconds * root, rcond=None)[0]
        weights = known / np.maximum(np.abs(design @ errors - seconds), 0.1)
    return dict(zip(probes, (errors - errors.mean()).tolist() if len(errors) else []))


def clock_offsets(pings: DataFrame, reach: int = 60) -> DataFrame:
    """Each probe's clock error in seconds, relative to the mean of all: ``tanzhen_id, offset_seconds``.

    Only the installed probes and one row for each pair of them that hears a
    device together are gathered for the fit. Probes that share no devices
    with others get the mean.
    """
    probes = [r[0] for r in pings.select("tanzhen_id").distinct().where("tanzhen_id is not null").orderBy("tanzhen_id").collect()]
    fitted = fit_offsets(probes, clock_peaks(clock_differences(pings, reach)).collect())
    return pings.sparkSession.createDataFrame(list(fitted.items()), "tanzhen_id string, offset_seconds double")
