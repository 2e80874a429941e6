"""The current certificate for each owned dwelling, merged from the typed table, portal download and change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.functions.conversion import cast_column
from hearthplan.functions.scoring import ban_start_date
from hearthplan.operators.graphs import aggregate_subtrees
from hearthplan.operators.ordered import first_row_per_group
from hearthplan.operators.skew import lookup_join
from hearthplan.schema import EXPIRY_DATE, ID, LABEL, REPLACED_ID
from hearthplan.sources.scratch import materialize


def build_letting_register(
    dwellings: DataFrame, loaded: DataFrame, portal: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return each dwelling's current certificate and the number of certificates reachable through replacements.

    The current certificate is chosen by preferring those not replaced, then the latest expiry date, then the lowest id.
    """
    certificates = materialize(_merge_certificate_sources(loaded, portal, feed))
    replaced_ids = (
        certificates.filter(F.col(ID) != F.col(REPLACED_ID))
        .select(F.col(REPLACED_ID).alias(ID))
        .distinct()
    )
    sort_key = F.struct(
        F.col("replaced").isNotNull().alias("replaced"),
        F.col(EXPIRY_DATE).isNull().alias("undated"),
        (-F.unix_date(EXPIRY_DATE)).alias("latest_first"),
        ID,
        LABEL,
        EXPIRY_DATE,
    )
    flagged = certificates.join(
        replaced_ids.withColumn("replaced", F.lit(True)), ID, "left"
    )
    subtrees = aggregate_subtrees(
        materialize(flagged.select(ID, REPLACED_ID, sort_key.alias("standing")))
    )
    return (
        lookup_join(
            dwellings.select("dwelling_id", "landlord_id", ID),
            subtrees.toDF(ID, "count", "first"),
            [ID],
            "left",
        )
        .select(
            "dwelling_id",
            "landlord_id",
            F.zeroifnull("count").alias("n_certificates"),
            F.col("first")[ID].alias("current_dpe"),
            f"first.{LABEL}",
            f"first.{EXPIRY_DATE}",
        )
        .withColumn("banned_from", ban_start_date())
    )


def _merge_certificate_sources(
    loaded: DataFrame, portal: DataFrame, feed: DataFrame
) -> DataFrame:
    """Deduplicate by id, preferring the latest feed message, then the typed table, then the first portal row."""
    combined = (
        feed.select(
            ID, LABEL, EXPIRY_DATE, REPLACED_ID, "changed_at", "message_id", "withdrawn"
        )
        .unionByName(loaded.select(ID, LABEL, EXPIRY_DATE), allowMissingColumns=True)
        .unionByName(
            portal.select(
                ID, LABEL, cast_column(EXPIRY_DATE), REPLACED_ID, "portal_row"
            ),
            allowMissingColumns=True,
        )
    )
    order = [
        F.desc_nulls_last("changed_at"),
        F.desc("message_id"),
        F.asc_nulls_first("portal_row"),
    ]
    deduplicated = first_row_per_group(combined.dropna(subset=ID), [ID], order)
    return deduplicated.filter("withdrawn IS NOT TRUE").select(
        ID, LABEL, EXPIRY_DATE, REPLACED_ID
    )
