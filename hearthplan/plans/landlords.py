"""Jobs that analyse landlord data: portfolios, leases and completed renovations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthplan.analysis import calibration, landlords, register, works
from hearthplan.policy import (
    LETTING_BAN_DATES,
    PLANNING_DATE,
    DEFAULT_ASSUMPTIONS,
    Assumptions,
)
from hearthplan.sources.tables import DataDir, read_table, read_tables


def landlord_portfolio_kpis(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the dashboard KPIs for each landlord's portfolio.

    The ratio of ``n_matched`` to ``n_owned`` is the share of the portfolio with a loaded certificate, which
    indicates how reliable the KPIs are.
    """
    return landlords.portfolio_kpis(
        *read_tables(spark, data_dir, "dwellings", "dpe_final"), assumptions
    )


def building_priorities(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Rank each landlord's buildings, since renovations are commissioned per building in practice.

    A building's score is the weighted gains of its F and G dwellings divided by their renovation cost.
    Buildings with nothing to renovate are excluded.
    """
    return landlords.rank_buildings(
        *read_tables(spark, data_dir, "dwellings", "dpe_final"), assumptions
    )


def vacancy_roadmap(
    spark: SparkSession,
    data_dir: DataDir,
    day: date = PLANNING_DATE,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Prioritise renovations by vacancy to avoid disrupting tenants.

    Each landlord's F and G dwellings are ranked by tier, then by score. The tiers are: (1) G and vacant on
    ``day``; (2) G and vacant within six months; (3) F and vacant before its letting ban; (4) all others.
    """
    tables = read_tables(spark, data_dir, "dwellings", "dpe_final", "leases")
    return landlords.build_vacancy_roadmap(*tables, day, assumptions)


def stranded_rent_by_month(
    spark: SparkSession,
    data_dir: DataDir,
    year: int = LETTING_BAN_DATES["G"].year,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Estimate the rent lost to vacancy in unrenovated G dwellings.

    For each landlord and month of ``year``, returns the number of dwellings without a lease for at least
    one day, the total vacant days, and the assumed rent for those days.
    """
    tables = read_tables(spark, data_dir, "dwellings", "dpe_final", "leases")
    return landlords.vacancy_rent_loss(*tables, year, assumptions)


def leases_started_under_ban(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find leases that may violate the letting ban.

    Returns one row per lease that started on or after the dwelling's ban date and before any renovation was
    completed, with the date of any later renovation.
    """
    return landlords.find_leases_under_ban(
        *read_tables(spark, data_dir, "leases", "dwellings", "dpe_final", "renovations")
    )


def calibrate_works_cost(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare assumed renovation costs with invoiced costs.

    For each label and building type, returns the median invoiced rate per square metre and the budget at
    both the invoiced and assumed rates.
    """
    return calibration.recalibrate_budget(
        *read_tables(spark, data_dir, "renovations", "dpe_final"), assumptions
    )


def calibrate_rent(
    spark: SparkSession,
    data_dir: DataDir,
    day: date = PLANNING_DATE,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare the assumed rent with rents from leases active on ``day``.

    For each postcode, returns the actual rent per square metre and the preserved rent at both the actual
    and assumed rates.
    """
    tables = read_tables(spark, data_dir, "leases", "dwellings", "dpe_final")
    return calibration.recalibrate_rent(*tables, day, assumptions)


def calibrated_priorities(
    spark: SparkSession,
    data_dir: DataDir,
    day: date = PLANNING_DATE,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Rescore F and G dwellings with invoiced rates and local rents, keeping the assumed score for comparison."""
    cost_rates_df = calibration.median_invoiced_rates(
        read_table(spark, data_dir, "renovations")
    )
    rent_rates_df = calibration.rent_rates_by_postcode(
        *read_tables(spark, data_dir, "leases", "dwellings"), day
    )
    return calibration.recalibrate_priorities(
        read_table(spark, data_dir, "dpe_final"),
        cost_rates_df,
        rent_rates_df,
        assumptions,
    )


def renovation_outcomes(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare estimated and actual costs and savings for completed renovations.

    Returns one row per renovated F or G certificate. Invoices are summed, and savings are computed from the
    latest consumption measurement.
    """
    return works.outcomes(
        *read_tables(spark, data_dir, "renovations", "dpe_final"), assumptions
    )


def backlog_by_month(
    spark: SparkSession,
    data_dir: DataDir,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2025, 12, 1),
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute the monthly renovation backlog to track progress against the letting bans.

    For each department and UTC month, returns the number of F and G dwellings renovated for the first time,
    the number remaining, and the remaining cost.
    """
    tables = read_tables(spark, data_dir, "dpe_final", "renovations")
    return works.monthly_backlog(*tables, first_month, last_month, assumptions)


def portfolio_letting_register(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the current certificate and letting ban date for each dwelling.

    A landlord's record may reference a certificate that has since been corrected, withdrawn or replaced,
    possibly several times. Source precedence is the change feed, then the typed table, then the portal download.
    """
    return register.build_letting_register(
        *read_tables(
            spark, data_dir, "dwellings", "dpe_final", "dpe_portal", "dpe_feed"
        )
    )


def rent_after_works(
    spark: SparkSession,
    data_dir: DataDir,
    day: date = PLANNING_DATE,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Report whether and when renovated dwellings were relet, and compare earned rent with assumed rent.

    Returns one row per F or G dwelling renovated before ``day``. Null or negative rents are treated as zero.
    """
    tables = read_tables(
        spark, data_dir, "dwellings", "dpe_final", "renovations", "leases"
    )
    return landlords.rent_after_works(*tables, day, assumptions)
