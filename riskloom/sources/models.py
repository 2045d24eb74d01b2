"""Frozen survival models: the model tables and a file-based model store.

A model is a row of ``risk_models`` plus its trees in ``risk_model_nodes``
(one row per node).  The store writes one folder per ``model_id``
(parameters as JSON, nodes as parquet) through partitioned writes, and
reads any set of stored models back with their explicit schemas.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schema import MODELS_SCHEMA, NODES_SCHEMA
from riskloom.session import table_path


def read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MODELS_SCHEMA).parquet(table_path(data_dir, "risk_models"))


def read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(NODES_SCHEMA).parquet(table_path(data_dir, "risk_model_nodes"))


def save_models(models: DataFrame, nodes: DataFrame, root: str) -> None:
    """Store each model under ``root``: ``params/model_id=<id>`` and ``nodes/model_id=<id>``."""
    models.write.mode("overwrite").partitionBy("model_id").json(os.path.join(root, "params"))
    (nodes.repartition("model_id").sortWithinPartitions("tree_id", "node_id")
     .write.mode("overwrite").partitionBy("model_id").parquet(os.path.join(root, "nodes")))


def load_models(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read stored models back as (models, nodes) frames with the table schemas."""
    params = spark.read.schema(MODELS_SCHEMA).json(os.path.join(root, "params"))
    nodes = spark.read.schema(NODES_SCHEMA).parquet(os.path.join(root, "nodes"))
    return (params.select(*[f.name for f in MODELS_SCHEMA.fields]),
            nodes.select(*[F.col(f.name) for f in NODES_SCHEMA.fields]))
