"""Group related shipper accounts using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from laneledger.functions.text import is_blank, loose_key
from laneledger.operators.graphs import connected_components
from laneledger.operators.joins import skew_join
from laneledger.sources.tables import read_shipments
from laneledger.workspace import materialize


def shipper_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shippers connected by shared payers and aggregate each group's volume."""
    return find_account_groups(read_shipments(spark, data_dir))


def find_account_groups(parcels: DataFrame) -> DataFrame:
    """Return one row per shipper, with its connected component's minimum id as ``group_id``."""
    shipper_payers = materialize(
        parcels.filter(col("shipper_id").isNotNull())
        .groupBy("shipper_id", "billing_name")
        .agg(count("tracking_id").alias("parcels"))
    )
    components = connected_components(_links(shipper_payers)).withColumnRenamed(
        "node", "shipper_id"
    )
    shippers = materialize(
        shipper_payers.groupBy("shipper_id")
        .agg(F.sum("parcels").alias("parcel_count"))
        .join(components, "shipper_id", "left")
        .withColumn("group_id", coalesce("root", "shipper_id"))
    )
    group_totals = shippers.groupBy("group_id").agg(
        count("*").alias("group_shippers"), F.sum("parcel_count").alias("group_parcels")
    )
    return skew_join(
        shippers, group_totals, ["group_id"], "inner", "shipper_id"
    ).select(
        "shipper_id", "group_id", "group_shippers", "parcel_count", "group_parcels"
    )


def _links(shipper_payers: DataFrame) -> DataFrame:
    """Build edges from each payer's shippers to that payer's minimum shipper id.

    This gives the same connected components as an edge between every pair.
    """
    billing_name = col("billing_name")
    payer_nodes = shipper_payers.filter(~is_blank(billing_name)).select(
        col("shipper_id").alias("node"), loose_key(billing_name).alias("payer")
    )
    payer_roots = payer_nodes.groupBy("payer").agg(F.min("node").alias("root"))
    edges = skew_join(payer_nodes, payer_roots, ["payer"], "inner", spread_by="node")
    return edges.filter(col("node") > col("root")).drop("payer")
