"""Models over published transactions, trained and applied with Spark ML.

Features come only from the transaction itself (type, amounts, balances,
balance changes, step, hour, day and category), never from labels, flags,
ids, names or batch columns. Feature assembly, training and scoring run as
Spark jobs over partitions; the fitted pipeline is saved so scoring can be
repeated without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = [
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
    "balance_change_orig",
    "balance_change_dest",
    "step",
    "transaction_hour",
    "transaction_day",
]

#: Training holds its partitions in memory and each task reads one of them whole.
ROWS_PER_PARTITION = 250_000


def transaction_features(snapshot: DataFrame) -> DataFrame:
    """Numeric feature columns as doubles, plus the two balance residuals.

    The residuals (how far each side's balance change is from the amount)
    carry most of the signal of drained or inconsistent accounts.
    """
    cols = [F.col(c).cast("double").alias(f"f_{c}") for c in NUMERIC_FEATURES]
    residual_orig = (F.col("oldbalanceorg") - F.col("amount") - F.col("newbalanceorig")).cast("double")
    residual_dest = (F.col("oldbalancedest") + F.col("amount") - F.col("newbalancedest")).cast("double")
    drained = (F.col("newbalanceorig") == 0) & (F.col("oldbalanceorg") > 0)
    return snapshot.select(
        "*",
        *cols,
        residual_orig.alias("f_residual_orig"),
        residual_dest.alias("f_residual_dest"),
        F.when(drained, 1.0).otherwise(0.0).alias("f_drained"),
    )


def fraud_pipeline(seed: int = 7) -> Pipeline:
    """Type and category one-hot encoded, numeric features assembled, then
    gradient-boosted trees (20 rounds, depth 5)."""
    feature_cols = [f"f_{c}" for c in NUMERIC_FEATURES] + ["f_residual_orig", "f_residual_dest", "f_drained"]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["type", "amount_category"], outputCols=["type_ix", "category_ix"],
                          handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_ix", "category_ix"], outputCols=["type_vec", "category_vec"]),
            VectorAssembler(inputCols=[*feature_cols, "type_vec", "category_vec"], outputCol="features",
                            handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=5, seed=seed),
        ]
    )


def spread_rows(rows: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """The same rows in partitions of at most about ``rows_per_partition``, however the source is split.

    Tables of no more rows than that stay as they are.
    """
    needed = -(-rows.count() // rows_per_partition)
    return rows.repartition(max(needed, rows.sparkSession.sparkContext.defaultParallelism)) if needed > 1 else rows


def train_fraud_model(training: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the fraud classifier on snapshot rows labelled by ``isfraud``."""
    used = spread_rows(training.select(*NUMERIC_FEATURES, "type", "amount_category", "isfraud"))
    labelled = transaction_features(used).withColumn("label", F.col("isfraud").cast("double"))
    return fraud_pipeline(seed).fit(labelled)


def score_transactions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(id, isfraud, score) with score the predicted fraud probability."""
    scored = model.transform(transaction_features(rows).withColumn("label", F.col("isfraud").cast("double")))
    return scored.select("id", "isfraud", vector_to_array("probability")[1].alias("score"))


def account_behaviour(snapshot: DataFrame) -> DataFrame:
    """Per originating account: volume, value and mix of its transactions."""
    share = {t: F.avg(F.when(F.col("type") == t, 1.0).otherwise(0.0)) for t in ("TRANSFER", "CASH_OUT", "PAYMENT")}
    return snapshot.groupBy(F.col("nameorig").alias("account")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
        F.max(F.col("amount").cast("double")).alias("max_amount"),
        share["TRANSFER"].alias("transfer_share"),
        share["CASH_OUT"].alias("cash_out_share"),
        share["PAYMENT"].alias("payment_share"),
        F.avg(F.when(F.col("newbalanceorig") == 0, 1.0).otherwise(0.0)).alias("drained_share"),
        (F.max("step") - F.min("step")).alias("active_steps"),
    )


def segment_accounts(snapshot: DataFrame, k: int = 6, seed: int = 11) -> tuple[DataFrame, PipelineModel]:
    """K-means segments of originating accounts over scaled behaviour features."""
    behaviour = account_behaviour(snapshot)
    inputs = behaviour.select(
        "*",
        F.log1p("txn_count").alias("x_count"),
        F.log1p("avg_amount").alias("x_avg"),
        F.log1p("max_amount").alias("x_max"),
        F.log1p(F.col("active_steps").cast("double")).alias("x_span"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=["x_count", "x_avg", "x_max", "x_span", "transfer_share", "cash_out_share",
                           "payment_share", "drained_share"],
                outputCol="raw_features",
            ),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(inputs)
    segments = model.transform(inputs).select(
        "account",
        F.col("segment").cast("int").alias("segment"),
        "txn_count",
        "total_amount",
        "avg_amount",
        "transfer_share",
        "cash_out_share",
        "payment_share",
        "drained_share",
    )
    return segments, model
