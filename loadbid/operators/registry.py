"""Checks and groupings of the service-point registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbid.functions.text import normalize_name
from loadbid.operators.components import connected_components

REGISTRY_COLUMNS = ["client_id", "zone", "element", "client", "meter"]
ATTRIBUTES = ["zone", "element", "client", "meter"]


def flag_registry(registry: DataFrame) -> DataFrame:
    """Every registry row with id_rows, conflicting and usable.

    conflicting: rows of the id differ in any attribute (nulls compare equal).
    Computed from the distinct rows per id, then joined back by id.
    """
    per_id = (
        registry.groupBy(*REGISTRY_COLUMNS).agg(F.count(F.lit(1)).alias("cnt"))
        .groupBy("client_id")
        .agg(F.sum("cnt").cast("long").alias("id_rows"), (F.count(F.lit(1)) > 1).alias("conflicting"))
    )
    usable = F.col("zone").isNotNull() & F.col("element").isNotNull() & F.col("client").isNotNull() & F.col("meter").isNotNull()
    return registry.join(per_id, "client_id").select(*REGISTRY_COLUMNS, "id_rows", "conflicting", usable.alias("usable"))


def duplicate_registry_ids(registry: DataFrame) -> DataFrame:
    per_row = registry.groupBy(*REGISTRY_COLUMNS).agg(F.count(F.lit(1)).alias("cnt"))
    return (
        per_row.groupBy("client_id")
        .agg(
            F.sum("cnt").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.array_sort(F.collect_set("element")).alias("elements"),
        )
        .where(F.col("n_rows") >= 2)
        .withColumn("conflicting", F.col("n_distinct") > 1)
    )


def client_name_variants(registry: DataFrame) -> DataFrame:
    """Normalized names behind two or more distinct raw client names.

    Names are reduced to their distinct raw values (with row counts) before the
    normalizing UDF runs, so it sees each raw name once.
    """
    names = registry.where(F.col("client").isNotNull()).groupBy("client").agg(F.count(F.lit(1)).alias("cnt"))
    normalized = names.withColumn("normalized", normalize_name(F.col("client")))
    return (
        normalized.groupBy("normalized")
        .agg(F.array_sort(F.collect_list("client")).alias("variants"), F.sum("cnt").cast("long").alias("n_rows"))
        .where(F.size("variants") >= 2)
    )


def element_zone_conflicts(registry: DataFrame) -> DataFrame:
    rows = registry.where(F.col("element").isNotNull() & F.col("zone").isNotNull())
    per_zone = rows.groupBy("element", "zone").agg(F.countDistinct("client_id").alias("points"))
    per_element = per_zone.groupBy("element").agg(
        F.array_sort(F.collect_list("zone")).alias("zones"),
        F.count(F.lit(1)).alias("n_zones"),
        F.min_by("zone", F.struct(-F.col("points"), F.col("zone"))).alias("main_zone"),
    ).where(F.col("n_zones") >= 2)
    points = rows.groupBy("element").agg(F.countDistinct("client_id").alias("n_points"))
    return per_element.join(points, "element").select("element", "zones", "n_zones", "n_points", "main_zone")


def element_link_groups(registry: DataFrame) -> DataFrame:
    """Connected groups of elements linked through shared service points.

    Each service point links its elements to the smallest of them, so no pairs
    of elements are enumerated, and the links are closed transitively however
    long the chains are. Needs a checkpoint directory.
    """
    edges = registry.where(F.col("element").isNotNull()).select("client_id", "element").distinct()
    least = edges.groupBy("client_id").agg(F.min("element").alias("least"))
    groups = connected_components(edges.join(least, "client_id"), "element", "least").withColumnRenamed("node", "element")
    labels = edges.select("element").distinct().join(groups, "element", "left").select(
        "element", F.coalesce("component", "element").alias("label"))
    shared = (
        edges.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_el"))
        .where(F.col("n_el") >= 2)
        .join(edges, "client_id")
        .join(labels, "element")
        .groupBy("label")
        .agg(F.countDistinct("client_id").alias("n_shared_points"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").join(shared, "label", "left").select(
        "element",
        F.col("label").alias("group_id"),
        F.col("group_size").cast("long"),
        F.coalesce(F.col("n_shared_points"), F.lit(0)).cast("long").alias("n_shared_points"),
    )
