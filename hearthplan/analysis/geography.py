"""Join certificates to the municipality register for coordinates, location validation, label shares and zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.analysis.dashboard import count_dwellings_by
from hearthplan.functions.scoring import is_poor_label
from hearthplan.functions.text import folded
from hearthplan.loading.cleaning import deduplicate_portal
from hearthplan.operators.graphs import with_component
from hearthplan.operators.skew import small_lookup_join, with_group_aggregates
from hearthplan.policy import LABELS
from hearthplan.schema import (
    COMMUNE,
    COMMUNE_CODE,
    DEPARTMENT,
    DWELLING_COUNT,
    ID,
    LABEL,
    POSTCODE,
)
from hearthplan.sources.scratch import materialize


def _explode_postcodes(communes: DataFrame) -> DataFrame:
    """Return one row per municipality and distinct non-null postcode."""
    return communes.withColumn(
        POSTCODE, F.explode(F.array_distinct(F.array_compact("codes_postaux")))
    )


def _build_adjacency(communes: DataFrame) -> DataFrame:
    """Build a deduplicated, symmetric edge list of neighbouring municipalities, including self-loops."""
    edges = communes.select("code_insee", F.explode("voisins").alias("nearby"))
    self_loops = communes.select("code_insee", "code_insee")
    return (
        edges.union(edges.select("nearby", "code_insee")).union(self_loops).distinct()
    )


def build_map_bubbles(scored: DataFrame, communes: DataFrame) -> DataFrame:
    """Count dwellings by postcode and label, and add the mean centre of the postcode's municipalities."""
    centres = (
        _explode_postcodes(
            communes.filter("centre.x_m IS NOT NULL AND centre.y_m IS NOT NULL")
        )
        .groupBy(POSTCODE)
        .agg(F.avg("centre.x_m").alias("x_m"), F.avg("centre.y_m").alias("y_m"))
    )
    return count_dwellings_by(scored, POSTCODE, LABEL).join(centres, POSTCODE, "left")


def find_location_mismatches(certificates: DataFrame, communes: DataFrame) -> DataFrame:
    """Return certificates whose municipality, postcode or department is missing or does not match the register."""
    location_cols = [COMMUNE, POSTCODE, DEPARTMENT]
    postcode_lookup = (
        _explode_postcodes(communes)
        .groupBy(POSTCODE)
        .agg(
            F.collect_set("code_departement").alias("departments"),
            F.collect_set(F.array("code_departement", "nom_commune")).alias("places"),
        )
    )
    mismatch_reason = (
        F.when(
            F.expr(" OR ".join(f"coalesce({name}, '') = ''" for name in location_cols)),
            "missing",
        )
        .when(F.col("departments").isNull(), "unknown_postcode")
        .when(~F.array_contains("departments", F.col(DEPARTMENT)), "wrong_department")
        .when(~F.array_contains("places", F.array(DEPARTMENT, COMMUNE)), "wrong_name")
    )
    joined = small_lookup_join(
        certificates.select(ID, *location_cols), postcode_lookup, [POSTCODE], "left"
    )
    return joined.select(ID, *location_cols, mismatch_reason.alias("fault")).filter(
        "fault IS NOT NULL"
    )


def resolve_names(
    certificates: DataFrame, communes: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each municipality name to the closest register name with the same postcode.

    Edit distances ignore case, accents and punctuation, and are computed once per distinct spelling and postcode.
    """
    postcode_lookup = (
        _explode_postcodes(communes.withColumn("name", folded("nom_commune")))
        .groupBy(POSTCODE)
        .agg(F.collect_list(F.struct("name", "code_insee")).alias("holders"))
    )
    name_counts = materialize(count_dwellings_by(certificates, COMMUNE, POSTCODE))

    def score_match(candidate: Column) -> Column:
        distance = F.levenshtein("spelt", candidate["name"], max_edits)
        return F.when(
            distance >= 0,
            F.struct(
                distance.alias("edit_distance"),
                candidate["code_insee"].alias("code_insee"),
            ),
        )

    return (
        small_lookup_join(name_counts, postcode_lookup, [POSTCODE], "left")
        .withColumn("spelt", folded(COMMUNE))
        .withColumn("nearest", F.array_min(F.transform("holders", score_match)))
        .select(
            COMMUNE,
            POSTCODE,
            DWELLING_COUNT,
            "nearest.code_insee",
            "nearest.edit_distance",
        )
    )


def _count_poor_labels(portal: DataFrame, communes: DataFrame) -> DataFrame:
    """Count labelled certificates, and those labelled F or G, for each municipality in the register."""
    counts = (
        deduplicate_portal(portal)
        .filter(F.col(LABEL).isin(*LABELS))
        .groupBy(F.col(COMMUNE_CODE).alias("code_insee"))
        .agg(
            F.count("*").alias("n_labelled"),
            F.count_if(is_poor_label()).alias("n_poor"),
        )
    )
    return materialize(
        communes.select("code_insee").join(counts, "code_insee", "left").fillna(0)
    )


def poor_label_shares(portal: DataFrame, communes: DataFrame) -> DataFrame:
    """Compute the share of F and G labels for each municipality, both excluding and including its neighbours."""
    counts = _count_poor_labels(portal, communes)
    nearby_shares = (
        _build_adjacency(communes)
        .join(counts.withColumnRenamed("code_insee", "nearby"), "nearby")
        .groupBy("code_insee")
        .agg(F.try_divide(F.sum("n_poor"), F.sum("n_labelled")).alias("nearby_share"))
    )
    return counts.withColumn("poor_share", F.try_divide("n_poor", "n_labelled")).join(
        nearby_shares, "code_insee"
    )


def find_renovation_zones(portal: DataFrame, communes: DataFrame) -> DataFrame:
    """Group adjacent municipalities into zones where their share of F and G labels exceeds the overall share."""
    counts = _count_poor_labels(portal, communes)
    total_poor, total_labelled = counts.agg(
        F.sum("n_poor"), F.sum("n_labelled")
    ).first()
    n_poor, n_labelled = (
        F.col(name).cast("decimal(19,0)") for name in ("n_poor", "n_labelled")
    )
    high_share_communes = counts.filter(
        n_poor * total_labelled > n_labelled * total_poor
    )
    edges = (
        _build_adjacency(communes)
        .join(high_share_communes, "code_insee", "semi")
        .join(
            high_share_communes.withColumnRenamed("code_insee", "nearby"),
            "nearby",
            "semi",
        )
    )
    zones = with_group_aggregates(
        materialize(with_component(high_share_communes, "code_insee", edges)),
        ["component"],
        F.min("code_insee").alias("zone_id"),
        F.count("*").alias("zone_communes"),
        F.sum("n_poor").alias("zone_poor"),
    )
    return zones.select("code_insee", "zone_id", "zone_communes", "zone_poor")
