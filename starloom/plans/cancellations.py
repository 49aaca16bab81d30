"""How likely listeners are to cancel soon, learned from what earlier listeners did before they cancelled."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import user_id
from starloom.functions.util import int_div
from starloom.operators import events as ev

CANCELLED_PAGE = "Cancellation Confirmation"
PERIOD_MILLIS = 30 * 86_400_000
#: What is counted per user and period; each count enters the model for the last period and for all time.
COUNTED = {"plays": [ev.PLAY_PAGE], "likes": ["Thumbs Up", "Add to Playlist", "Add Friend"], "dislikes": ["Thumbs Down", "Error"],
           "plan_changes": ["Downgrade", "Submit Downgrade", "Upgrade", "Submit Upgrade"], "cancellations": [CANCELLED_PAGE]}


def user_states(log: DataFrame, cutoff: int) -> DataFrame:
    """What was known of each user at the cutoff and at the end of each 30-day period before it.

    Rows (user_id, age, features..., cancels): ``age`` counts periods back from the cutoff, ``cancels`` tells whether the user
    cancelled in the period after, NULL at the cutoff itself.  Users appear from their first play on.  The log is
    aggregated once, to a row per user and period; everything else works on these rows.
    """
    events = (log.where((F.col("ts") < cutoff) & (F.col("userId") != "") & F.col("page").isin(sum(COUNTED.values(), [])))
              .select("sessionId", "itemInSession", user_id("userId").alias("user_id"), "page",
                      int_div(F.lit(cutoff - 1) - F.col("ts"), PERIOD_MILLIS).cast("int").alias("age"))
              .dropna(subset=["user_id"]).dropDuplicates(["sessionId", "itemInSession"]))
    counts = events.groupBy("user_id", "age").agg(*[F.count_if(F.col("page").isin(pages)).alias(n) for n, pages in COUNTED.items()])
    grid = counts.groupBy("user_id").agg(F.max("age").alias("first")).select(
        "user_id", F.explode(F.sequence("first", F.lit(0))).alias("age"))
    in_time = Window.partitionBy("user_id").orderBy(F.desc("age"))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = grid.join(counts, ["user_id", "age"], "left").fillna(0)
    known = rows.select(
        "user_id", "age", *[F.log1p(n).alias(f"{n}_lately") for n in COUNTED], *[F.log1p(F.sum(n).over(so_far)).alias(f"{n}_ever") for n in COUNTED],
        (F.lead("cancellations").over(in_time) > 0).cast("double").alias("cancels"))
    return known.where("plays_ever > 0")


def cancellation_risk(log: DataFrame, cutoff: int) -> DataFrame:
    """Rows (user_id, risk): the probability that a user cancels within 30 days from ``cutoff`` (epoch milliseconds).

    Has every named user with a play before the cutoff, and uses only what was logged before it.  A logistic regression learns
    from the users' states at the ends of all earlier periods, each counting half as much as the one after it.  If the log
    has no earlier period, or nobody cancelled in one, every risk is 0.
    """
    states = user_states(log, cutoff).checkpoint()
    past, now = states.where("cancels is not null").withColumn("weight", F.pow(0.5, "age")), states.where("age = 0")
    if past.where("cancels = 1").isEmpty():
        return now.select("user_id", F.lit(0.0).alias("risk"))
    features = VectorAssembler(inputCols=[f"{n}_{span}" for span in ("lately", "ever") for n in COUNTED], outputCol="features")
    model = LogisticRegression(labelCol="cancels", weightCol="weight", regParam=0.01).fit(features.transform(past))
    return model.transform(features.transform(now)).select("user_id", vector_to_array("probability")[1].alias("risk"))
