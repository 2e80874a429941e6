"""Jobs that summarise the housing stock and group its certificates into homes, worksites and zones."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthplan.analysis import dashboard, geography, homes, stock
from hearthplan.policy import DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import LABEL
from hearthplan.sources.tables import DataDir, read_table, read_tables


def count_by_label(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count loaded dwellings per energy label, including unscorable ones."""
    return dashboard.count_dwellings_by(read_table(spark, data_dir, "dpe_final"), LABEL)


def communes_by_count(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return municipalities in descending order of loaded dwelling count."""
    return stock.communes_by_count(read_table(spark, data_dir, "dpe_final"))


def count_by_commune(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the loaded dwelling count and rank for each municipality name, ordered by rank.

    Unscorable certificates are included. Ties share a rank.
    """
    return stock.rank_communes(read_table(spark, data_dir, "dpe_final"))


def letting_ban_exposure(
    spark: SparkSession,
    data_dir: DataDir,
    days: Sequence[date] = stock.DEADLINES,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Estimate the cost of the letting bans, assuming no renovations.

    Per department and date, returns the number of banned dwellings, how many of them also have an expired
    certificate, and the annual rent at risk.
    """
    return stock.ban_exposure(
        read_table(spark, data_dir, "dpe_final"), days, assumptions
    )


def certificate_expiry_calendar(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count certificate expiries by month to show when reassessments are due.

    Returns one row per department and month with expiries, with the cumulative count and share. Certificates
    with a null expiry date form a separate group and are excluded from both cumulative metrics.
    """
    return stock.expiry_calendar(read_table(spark, data_dir, "dpe_final"))


def stock_by_decade_and_type(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise energy performance by building type and construction decade.

    Returns the share of G labels, the exact median consumption and bill, and the area-weighted consumption
    for each group.
    """
    return stock.summarise_by_decade_and_type(read_table(spark, data_dir, "dpe_final"))


def poor_share_by_commune(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the share of F and G labels, so that municipalities of different sizes can be compared.

    Returns one row per municipality in the register, with its own share and that of its neighbourhood.
    Reads the raw extract because the typed table excludes the better labels.
    """
    return geography.poor_label_shares(
        *read_tables(spark, data_dir, "dpe_portal", "communes")
    )


def renovation_zones(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group municipalities into zones for joint renovation programmes.

    A zone is a connected component of adjacent municipalities that each exceed the overall share of F and G
    labels. Returns one row per such municipality; each zone is identified by its lowest municipality code.
    """
    return geography.find_renovation_zones(
        *read_tables(spark, data_dir, "dpe_portal", "communes")
    )


def current_certificate_per_home(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the most recently issued certificate per home, so that budgets do not double-count reassessments.

    Deduplicates by municipality, street and door, ignoring case and leading or trailing spaces. Each
    certificate with an incomplete address is treated as a separate home.
    """
    return homes.get_latest_certificates(read_table(spark, data_dir, "dpe_portal"))


def label_transitions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise label transitions between certificates and their replacements.

    Returns one row per pair of previous and new labels, with the mean time between the two certificates and
    the mean change in consumption.
    """
    return homes.label_transitions(read_table(spark, data_dir, "dpe_portal"))


def replacement_chains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve each certificate to the root of its replacement chain and flag superseded certificates.

    Self-references and references to unknown ids are ignored. A chain that ends in a cycle has no root.
    """
    return homes.resolve_replacement_chains(read_table(spark, data_dir, "dpe_portal"))


def same_home_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Assign each certificate a home id, which the open data does not provide.

    A home is a connected component of certificates linked by replacements or matching addresses. Each
    certificate gets its component's minimum id and certificate count.
    """
    return homes.assign_home_ids(read_table(spark, data_dir, "dpe_portal"))


def worksite_clusters(
    spark: SparkSession, data_dir: DataDir, reach_m: float = 150.0
) -> DataFrame:
    """Cluster nearby F and G dwellings into worksites that a single contractor could handle.

    A worksite is a connected component of geolocated certificates, linked when at most ``reach_m`` metres
    apart. Each certificate gets its worksite's minimum id, size and count of G labels.
    """
    return homes.cluster_worksites(read_table(spark, data_dir, "dpe_portal"), reach_m)
