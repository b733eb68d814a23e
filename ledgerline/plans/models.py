"""Model jobs: fraud scoring and account segmentation."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import models, transform
from ledgerline.session import new_workspace
from ledgerline.sources import catalog

HOLDOUT_MODULUS = 5


def fraud_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on snapshot rows with id mod 5 <> 0, store the model, score the rest."""
    snapshot = transform.snapshot_rows(catalog.landing(spark, tables_dir))
    held_out = (F.col("id") % HOLDOUT_MODULUS) == 0
    model = models.train_fraud_model(snapshot.where(~held_out))
    path = f"{new_workspace(spark, 'fraud-model')}/model"
    model.write().save(path)
    return models.score_transactions(PipelineModel.load(path), snapshot.where(held_out))


def account_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster originating accounts by behaviour; the fitted model is stored."""
    snapshot = transform.snapshot_rows(catalog.landing(spark, tables_dir))
    segments, model = models.segment_accounts(snapshot)
    model.write().save(f"{new_workspace(spark, 'account-segments')}/model")
    return segments
