"""How many members each branch will lose by the next period, forecast from member activity.

A regression tree (Spark MLlib, trained across the cluster) learns each member's chance of
being gone next period from what the member did before: its leaves hold the share of members
who left, so the chances of a branch's members add up to its expected loss.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators.labels import assign_toplines
from arbor.operators.periods import with_campaign_id
from arbor.plans.common import calendar, roster
from arbor.session import cut_lineage
from arbor.sources.tables import read_member_activity

FORECAST_CAMPAIGNS = 26
FEATURES = ["logins", "brochures", "overdue", "login_trend", "brochure_trend", "periods"]


def member_examples(members: DataFrame, activity: DataFrame, periods: DataFrame) -> DataFrame:
    """``members`` with ``FEATURES`` and ``lost``: 1 when the member is absent from the next period.

    ``lost`` is null where the period with the next ordinal is not on the roster.  Features use
    the member's rows up to the campaign only.  Missing activity is -1; repeated activity rows
    count once.  A window holds one member, so at most one row per period.
    """
    done = activity.groupBy("campaign", "id").agg(*[F.max(c).cast("double").alias(c) for c in ("logins", "brochures", "overdue")])
    held = with_campaign_id(members.select("campaign", "id", "topline_id"), periods, "campaign", "_ordinal").join(done, ["campaign", "id"], "left")
    on_roster = with_campaign_id(members.select("campaign").distinct(), periods, "campaign", "_next").where("_next is not null")
    # One row per reporting period of the calendar.
    held = held.join(F.broadcast(on_roster.select((F.col("_next") - 1).alias("_ordinal"), F.lit(True).alias("_known"))), "_ordinal", "left")
    order = Window.partitionBy("id").orderBy("campaign")
    before = order.rowsBetween(-3, -1)
    stays = F.coalesce(F.lead("_ordinal").over(Window.partitionBy("id").orderBy("_ordinal")) == F.col("_ordinal") + 1, F.lit(False))

    def trend(name: str):
        return F.coalesce((F.col(name) + 1) / (F.avg(name).over(before) + 1), F.lit(-1.0))

    return held.select("campaign", "id", "topline_id", F.when(F.col("_known"), (~stays).cast("double")).alias("lost"),
                       *[F.coalesce(c, F.lit(-1.0)).alias(c) for c in ("logins", "brochures", "overdue")],
                       trend("logins").alias("login_trend"), trend("brochures").alias("brochure_trend"),
                       F.row_number().over(order).cast("double").alias("periods"))


def with_leaving_chance(examples: DataFrame, forecast: list[int]) -> DataFrame:
    """Rows of the ``forecast`` campaigns with ``chance``, learnt from earlier campaigns alone.

    The last campaign before them is left out of the learning too, as only a forecast
    campaign shows who left it.  Without earlier campaigns every chance is 0.
    """
    wanted = examples.where(F.col("campaign").isin(forecast))
    earlier = examples.where(F.col("campaign") < min(forecast, default=0))
    newest = earlier.agg(F.max("campaign")).first()[0]
    train = earlier.where((F.col("campaign") < F.lit(newest)) & F.col("lost").isNotNull())
    if train.isEmpty():
        return wanted.withColumn("chance", F.lit(0.0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    tree = DecisionTreeRegressor(labelCol="lost", predictionCol="chance", maxDepth=7, minInstancesPerNode=50, seed=1)
    return tree.fit(vectors.transform(train)).transform(vectors.transform(wanted)).drop("features")


def branch_attrition_forecast(spark: SparkSession, data_dir: str, campaigns: int = FORECAST_CAMPAIGNS) -> DataFrame:
    """Members, lost members and expected losses of every branch in the last ``campaigns`` roster campaigns."""
    labels = assign_toplines(roster(spark, data_dir)).select("campaign", "id", "topline_id")
    examples = cut_lineage(member_examples(labels, read_member_activity(spark, data_dir), calendar(spark, data_dir)))
    # Only campaign codes come to the driver.
    newest = [r[0] for r in examples.select("campaign").distinct().orderBy(F.col("campaign").desc()).limit(campaigns).collect()]
    return (with_leaving_chance(examples, newest).where("topline_id is not null").groupBy("campaign", "topline_id")
            .agg(F.count("*").alias("members"), F.sum("lost").cast("bigint").alias("lost"), F.sum("chance").alias("_expected"))
            .select("campaign", "topline_id", "members", "lost",
                    F.least(F.col("_expected"), F.col("members").cast("double")).alias("expected_lost")))
