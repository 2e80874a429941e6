"""Resolve certificates to homes and worksites using addresses, replacement links and coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.functions.conversion import cast_column
from hearthplan.functions.numbers import round_half_up
from hearthplan.functions.scoring import is_label_g, is_poor_label
from hearthplan.functions.text import tidied
from hearthplan.loading.cleaning import deduplicate_portal
from hearthplan.operators.graphs import connected_components, find_roots
from hearthplan.operators.proximity import with_proximity_cluster
from hearthplan.operators.skew import lookup_join, with_group_aggregates
from hearthplan.schema import (
    COMMUNE_CODE,
    CONSUMPTION,
    ADDRESS_COMPLEMENT,
    ID,
    ISSUE_DATE,
    LABEL,
    REPLACED_ID,
    STREET,
)
from hearthplan.sources.scratch import materialize


def _place() -> Column:
    """Build a key from municipality, street and address complement, or from the certificate id if any is missing."""
    address_cols = (COMMUNE_CODE, STREET, ADDRESS_COMPLEMENT)
    is_complete = F.expr(" AND ".join(f"trim({name}) != ''" for name in address_cols))
    # Escape the separator to prevent key collisions between different addresses.
    escaped_cols = [
        F.replace(tidied(name), F.lit("|"), F.lit("|-")) for name in address_cols
    ]
    return (
        F.when(is_complete, F.concat_ws("|+", *escaped_cols))
        .otherwise(F.concat(F.lit("|#"), ID))
        .alias("place")
    )


def get_latest_certificates(portal: DataFrame) -> DataFrame:
    """Return the latest certificate per home. A certificate with an incomplete address counts as a separate home."""
    return (
        deduplicate_portal(portal)
        .groupBy(_place())
        .agg(
            F.max(F.struct(ISSUE_DATE, "portal_row", ID, LABEL)).alias("latest"),
            F.count("*").alias("n_certificates"),
            F.min(ISSUE_DATE).alias("first_issued"),
        )
        .select(
            f"latest.{ID}",
            f"latest.{ISSUE_DATE}",
            f"latest.{LABEL}",
            "n_certificates",
            "first_issued",
        )
    )


def label_transitions(portal: DataFrame) -> DataFrame:
    """Return the replacement count, mean days elapsed and mean consumption change by old and new label."""
    certificates = materialize(
        deduplicate_portal(portal).select(
            ID, REPLACED_ID, LABEL, ISSUE_DATE, cast_column(CONSUMPTION)
        )
    )
    predecessors = certificates.select(ID, LABEL, ISSUE_DATE, CONSUMPTION).toDF(
        REPLACED_ID, "label_before", "issued_before", "consumption_before"
    )
    return (
        lookup_join(
            certificates.filter(F.col(ID) != F.col(REPLACED_ID)),
            predecessors,
            [REPLACED_ID],
        )
        .groupBy("label_before", F.col(LABEL).alias("label_after"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(F.datediff(ISSUE_DATE, "issued_before")).alias("mean_days"),
            F.avg(F.col(CONSUMPTION) - F.col("consumption_before")).alias(
                "mean_change"
            ),
        )
    )


def resolve_replacement_chains(portal: DataFrame) -> DataFrame:
    """Return each certificate's replacement chain root and depth, flagging cycles and superseded certificates."""
    certificates = materialize(deduplicate_portal(portal).select(ID, REPLACED_ID))
    replacements = certificates.filter(F.col(ID) != F.col(REPLACED_ID))
    known_ids = certificates.select(F.col(ID).alias(REPLACED_ID))
    edges = materialize(
        lookup_join(replacements, known_ids, [REPLACED_ID]).select(ID, REPLACED_ID)
    )
    roots = find_roots(edges).select(
        F.col("node").alias(ID), F.struct("origin", "depth").alias("trace")
    )
    superseded = (
        edges.select(F.col(REPLACED_ID).alias(ID))
        .distinct()
        .withColumn("superseded", F.lit(True))
    )
    return (
        certificates.join(roots, ID, "left")
        .join(superseded, ID, "left")
        .selectExpr(
            ID,
            f"if(trace IS NULL, {ID}, trace.origin) AS origin_dpe",
            "int(if(trace IS NULL, 0, trace.depth)) AS chain_depth",
            "trace IS NOT NULL AND trace.origin IS NULL AS in_loop",
            "coalesce(superseded, false) AS superseded",
        )
    )


def assign_home_ids(portal: DataFrame) -> DataFrame:
    """Assign a shared ``home_id`` to certificates connected by replacement links or matching addresses.

    All certificates at an address collapse into a single node. This keeps the graph small, as only the
    few replacements that link different addresses remain as edges.
    """
    certificates = materialize(
        deduplicate_portal(portal).select(ID, REPLACED_ID, _place())
    )
    predecessors = certificates.select(ID, "place").toDF(REPLACED_ID, "earlier_place")
    edges = lookup_join(certificates, predecessors, [REPLACED_ID]).select(
        "place", "earlier_place"
    )
    components = connected_components(edges).toDF("place", "component")
    addresses = certificates.groupBy("place").agg(
        F.min(ID).alias("home_id"), F.count("*").alias("n_certificates")
    )
    aggregates = F.min("home_id").alias("home_id"), F.sum("n_certificates").alias(
        "n_certificates"
    )
    component_stats = (
        components.join(addresses, "place")
        .groupBy("component")
        .agg(F.struct(*aggregates).alias("merged"))
    )
    homes = addresses.join(
        lookup_join(components, component_stats, ["component"]), "place", "left"
    )
    homes = homes.select(
        "place",
        F.coalesce("merged", F.struct("home_id", "n_certificates")).alias("home"),
    )
    return lookup_join(certificates.select(ID, "place"), homes, ["place"]).select(
        ID, "home.*"
    )


def cluster_worksites(portal: DataFrame, max_distance_m: float = 150.0) -> DataFrame:
    """Cluster geolocated F and G certificates into sites, transitively linking points within ``max_distance_m`` metres."""
    points = materialize(
        deduplicate_portal(portal)
        .filter(is_poor_label())
        .filter("x_m IS NOT NULL AND y_m IS NOT NULL AND (x_m != 0 OR y_m != 0)")
        .select(
            ID,
            LABEL,
            round_half_up("x_m * 10", 0).alias("x"),
            round_half_up("y_m * 10", 0).alias("y"),
        )
    )
    sites = with_group_aggregates(
        materialize(
            with_proximity_cluster(points, round(max_distance_m * 10)).drop("x", "y")
        ),
        ["component"],
        F.min(ID).alias("site_id"),
        F.count("*").alias("site_size"),
        F.count_if(is_label_g()).alias("site_g"),
    )
    return sites.select(ID, "site_id", "site_size", "site_g")
