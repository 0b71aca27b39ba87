"""The model registry: saved per-station mean and volatility models.

A station can have several versions; serving uses the latest (latest
``trained_at``, ties to the larger ``model_id``), picked with ``max_by``
in one keyed aggregate, so the lookup is a table, never a driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast import schemas

REGISTRY_COLUMNS = [f.name for f in schemas.MODEL_REGISTRY.fields]


def latest_models(registry: DataFrame, require_vol: bool = False) -> DataFrame:
    """One row per station: its latest model (optionally the latest with a volatility model)."""
    reg = registry.where(F.col("vol").isNotNull()) if require_vol else registry
    cols = [c for c in REGISTRY_COLUMNS if c != "location_id"]
    latest = reg.groupBy("location_id").agg(
        F.max_by(F.struct(*cols), F.struct("trained_at", "model_id")).alias("_m"))
    return latest.select("location_id", "_m.*")


def save_models(models: DataFrame, path: str) -> None:
    """Append registry rows to a Parquet model store."""
    models.select(*REGISTRY_COLUMNS).write.mode("append").parquet(path)


def load_models(spark, path: str) -> DataFrame:
    return spark.read.schema(schemas.MODEL_REGISTRY).parquet(path)
