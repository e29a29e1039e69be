"""A learned alternative to the fixed rules, trained on labelled history.

Features per payment are the rule inputs as numbers: amount against the card's
recent genuine amounts and its prior limit, the holder's credit score, the
implied travel speed and the hour of day.  History rows get them from what was
known just before each payment (as in the backtest); new payments get them from
the profile table and its stored position.  Missing inputs count as zero.
Training and scoring are Spark ML stages, so both run distributed in the JVM.

The model learns from history before ``TRAIN_BEFORE``; the labels of later rows
only show how well it ranks them.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.operators.limits import SIGMAS
from swipeguard.operators.ranking import genuine_filter, top_recent
from swipeguard.plans.backtest import labelled_with_context
from swipeguard.plans.ledger import build_ledger, history
from swipeguard.plans.screening import _stateless_rows
from swipeguard.session import new_run_dir, reliable_checkpoint
from swipeguard.sources.history import FRAUD
from swipeguard.sources.postcodes import load_postcodes
from swipeguard.sources.tables import Tables

FEATURES = [
    "amount_jump", "amount_ratio", "amount_z", "log_amount", "credit_score", "log_speed", "hour_sin", "hour_cos", "no_limit",
]

# History from this time on (UTC) is held out.
TRAIN_BEFORE = "2024-01-01 00:00:00"

# Deviations beyond this many standard deviations are capped.
Z_CAP = 20.0
RATIO_CAP = 100.0

# Speeds are capped before the log so an instant jump stays finite.
SPEED_CAP_KM_S = 100.0


def _features(df: DataFrame, ucl: Column, speed: Column, mean: Column, std: Column) -> DataFrame:
    """``df`` (amount, score, transaction_ts) with FEATURES, none of them null."""
    amount = F.greatest(F.coalesce("amount", F.lit(0.0)), F.lit(0.0))
    hour = F.hour("transaction_ts") + F.minute("transaction_ts") / F.lit(60.0)
    angle = hour / F.lit(24.0) * F.lit(2 * math.pi)
    z = F.when(std > 0, (amount - mean) / std)
    features = {
        "amount_jump": F.when(mean > 0, F.log1p(amount / mean)),
        "amount_ratio": F.when(ucl > 0, F.least(amount / ucl, F.lit(RATIO_CAP))),
        "amount_z": F.greatest(F.lit(-Z_CAP), F.least(F.lit(Z_CAP), z)),
        "log_amount": F.log1p(amount),
        "credit_score": F.col("score").cast("double"),
        "log_speed": F.log1p(F.least(speed, F.lit(SPEED_CAP_KM_S))),
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
        "no_limit": F.when(ucl > 0, F.lit(0.0)).otherwise(F.lit(1.0)),
    }
    # greatest() and least() skip nulls, so a missing deviation is told apart first.
    features["amount_z"] = F.when(z.isNotNull(), features["amount_z"])
    return df.select("*", *(F.coalesce(features[name], F.lit(0.0)).alias(name) for name in FEATURES))


def labelled_features(ledger: DataFrame, member_scores: DataFrame, postcodes, sigmas: float = SIGMAS) -> DataFrame:
    """Labelled history (seq, card_id, transaction_ts, status) with FEATURES."""
    known = labelled_with_context(ledger, member_scores, postcodes)
    ucl = F.when(F.col("prior_n") > 0, F.col("prior_mean") + F.lit(float(sigmas)) * F.col("prior_std"))
    return _features(known, F.coalesce(ucl, F.lit(0.0)), F.col("speed"), F.col("prior_mean"), F.col("prior_std"))


def fraud_model() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.001
    )
    return Pipeline(stages=[assembler, scaler, lr])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on rows with FEATURES and status; both labels carry equal total weight."""
    rows = labelled.withColumn("label", (F.col("status") == F.lit(FRAUD)).cast("double"))
    counts = rows.agg(F.sum("label").alias("fraud"), F.count(F.lit(1)).alias("n")).first()
    ratio = (counts["n"] - counts["fraud"]) / counts["fraud"] if counts["fraud"] else 1.0
    return fraud_model().fit(rows.withColumn("weight", F.when(F.col("label") > 0, F.lit(ratio)).otherwise(F.lit(1.0))))


def with_fraud_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).withColumn("p_fraud", vector_to_array("probability")[1])


def recent_amount_stats(ledger: DataFrame) -> DataFrame:
    """Per card: mean and population deviation of its ten latest genuine amounts."""
    top = top_recent(genuine_filter(ledger))
    return top.groupBy("card_id").agg(
        F.avg("amount").alias("recent_mean"), F.stddev_pop("amount").alias("recent_std")
    )


# -- jobs over a folder of tables ------------------------------------------------

def fraud_classifier_train(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train on labelled history before 2024, save the model, and score later history and every payment.

    Returns source (``history`` or ``stream``), seq, card_id, label (null for
    payments) and p_fraud.  The model goes to ``model_path``, by default a new
    folder for saved models; ``PipelineModel.load`` reads it for later scoring.
    """
    tables = Tables(spark, folder)
    ledger = reliable_checkpoint(build_ledger(history(tables)))
    # The label counts, the scaler and every step of the regression read these rows.
    labelled = reliable_checkpoint(
        labelled_features(ledger, tables.member_scores, load_postcodes(tables.postcode_geo))
    )
    past = F.col("transaction_ts") < F.lit(TRAIN_BEFORE).cast("timestamp")
    path = model_path or new_run_dir(spark, "fraud-model")
    train(labelled.where(past)).save(path)
    model = PipelineModel.load(path)

    payments = _stateless_rows(spark, folder).join(recent_amount_stats(ledger), "card_id", "left")
    features = _features(payments, F.col("ucl"), F.col("speed"), F.col("recent_mean"), F.col("recent_std"))
    scored = [
        with_fraud_probability(model, rows).select(F.lit(source).alias("source"), "seq", "card_id", label.alias("label"), "p_fraud")
        for source, rows, label in (
            ("history", labelled.where(~past), F.col("status")),
            ("stream", features, F.lit(None).cast("string")),
        )
    ]
    return scored[0].union(scored[1])
