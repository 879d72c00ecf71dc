"""Churn model: which members will be gone from the roster next period.

Every (campaign, member) pair whose next calendar period is on the roster
becomes a training example: features from that campaign, label 1 when the
member is absent from the next period.  A logistic regression (Spark MLlib,
trained across the cluster) is fitted on all but the newest labelled
campaigns, checked on those held-out campaigns, and then scores the members
of the newest roster campaign.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators.periods import with_campaign, with_campaign_id
from arbor.operators.subtree import recruit_counts
from arbor.plans.common import calendar, roster_columns
from arbor.plans.member_lists import member_activity
from arbor.session import cut_lineage

HOLDOUT_CAMPAIGNS = 6
NUMERIC_FEATURES = ["own", "qv_f", "generation_f", "active_f", "recruits_f", "tenure", "idle"]


def churn_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and label (absent next period) per member and campaign."""
    members, periods = roster_columns(spark, data_dir, "account_key", "status", "qv"), calendar(spark, data_dir)
    rows = member_activity(spark, data_dir, members).where(F.col("ordinal").isNotNull())
    recruits = recruit_counts(members)
    rows = rows.join(recruits, ["campaign", "id"], "left")
    by_member = Window.partitionBy("id").orderBy("ordinal")
    history = by_member.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("tenure", F.row_number().over(by_member).cast("double"))
                .withColumn("idle", F.sum((~F.col("active")).cast("int")).over(history)
                            .cast("double"))
                .withColumn("stays", F.coalesce(F.lead("ordinal").over(by_member) == F.col("ordinal") + 1, F.lit(False))))
    rows = rows.select(
        "campaign", "id", "ordinal",
        F.coalesce(F.col("own_qv_dtc"), F.lit(0)).cast("double").alias("own"),
        F.coalesce(F.col("qv"), F.lit(0)).cast("double").alias("qv_f"),
        F.coalesce(F.col("generation"), F.lit(0)).cast("double").alias("generation_f"),
        F.col("active").cast("double").alias("active_f"),
        F.coalesce(F.col("recruits"), F.lit(0)).cast("double").alias("recruits_f"),
        "tenure", "idle", "stays",
        F.coalesce(F.upper(F.trim("status")), F.lit("UNKNOWN")).alias("status_key"))
    # The few campaigns come from the stored roster, so that the features are worked out only once.
    held = with_campaign_id(members.select("campaign").distinct(), periods, "campaign", "ordinal").where(F.col("ordinal").isNotNull())
    nxt = with_campaign(held, periods, "ordinal", 1, "next_campaign").select("campaign", "next_campaign")
    last = held.agg(F.max("campaign")).first()[0]
    labelled = rows.join(F.broadcast(nxt), "campaign", "left")
    can_label = F.col("next_campaign").isNotNull() & (F.col("next_campaign") <= F.lit(last))
    return labelled.select(
        "campaign", "id", *NUMERIC_FEATURES, "status_key",
        F.when(can_label, F.when(F.col("stays"), 0.0).otherwise(1.0)).alias("label"))


def _pipeline() -> Pipeline:
    status = StringIndexer(inputCol="status_key", outputCol="status_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["status_ix"], outputCols=["status_vec"])
    features = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "status_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01, standardization=True)
    return Pipeline(stages=[status, onehot, features, model])


def fit_churn_model(examples: DataFrame, holdout: int = HOLDOUT_CAMPAIGNS):
    """Fit on older campaigns; return (model, held-out area under ROC)."""
    labelled = examples.where(F.col("label").isNotNull())
    # Only the codes of the newest ``holdout`` campaigns come back to the driver.
    campaigns = [r[0] for r in labelled.select("campaign").distinct()
                 .orderBy(F.col("campaign").desc()).limit(holdout).collect()]
    train = labelled.where(~F.col("campaign").isin(campaigns))
    test = labelled.where(F.col("campaign").isin(campaigns))
    model = _pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return model, auc


def member_churn_model(spark: SparkSession, data_dir: str,
                       holdout: int = HOLDOUT_CAMPAIGNS) -> DataFrame:
    """Churn probability of every member of the newest roster campaign."""
    # Materialised once: fitting, evaluation and scoring each read it.
    examples = cut_lineage(churn_examples(spark, data_dir))
    model, auc = fit_churn_model(examples, holdout)
    newest = examples.agg(F.max("campaign")).first()[0]
    scored = model.transform(examples.where(F.col("campaign") == newest))
    return scored.select("campaign", "id",
                         vector_to_array("probability")[1].alias("churn_probability"),
                         F.lit(auc).alias("holdout_auc"))
