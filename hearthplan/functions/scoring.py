"""The scoring model: renovation cost, gains and urgency for each dwelling.

The formulas are SQL strings so that DataFrame jobs and the catalog view share one definition.
"""

from dataclasses import asdict, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthplan.functions.numbers import round_half_up_sql
from hearthplan.policy import (
    MAX_CONSUMPTION_BY_LABEL,
    LETTING_BAN_DATES,
    POOR_LABELS,
    DEFAULT_ASSUMPTIONS,
    Assumptions,
)
from hearthplan.schema import AREA, CONSUMPTION, COST, LABEL, RENT, SAVING, SCORE

ASSUMPTION_NAMES = [field.name for field in fields(Assumptions)]
BONUS = "urgency_bonus"
SCORABLE_PREDICATE = f"{AREA} > 0 AND {CONSUMPTION} IS NOT NULL"

# Sentinel for ``assumptions``: read the six values from the row's columns of the same names.
FROM_COLUMNS = None


def build_metric_expressions(
    assumptions: Assumptions | None, label: str = LABEL, area: str = AREA
) -> dict[str, str]:
    """Return the SQL expression for each metric, keyed by column name."""
    if assumptions is FROM_COLUMNS:
        params = {name: name for name in ASSUMPTION_NAMES}
    else:
        params = {
            name: f"({float(value)!r}D)" for name, value in asdict(assumptions).items()
        }
    cost_per_m2 = f"if({label} = 'G', {params['cost_g']}, {params['cost_f']})"
    bonus = f"if({label} = 'G', {params['bonus_g']}, 1D)"
    excess_consumption = f"({CONSUMPTION} - {params['target_conso']})"
    gain_per_m2 = f"({params['rent']} * 12 + {excess_consumption} * {params['price']})"
    return {
        COST: f"if({label} IN ('F', 'G'), {area} * {cost_per_m2}, NULL)",
        RENT: f"{area} * {params['rent']} * 12",
        SAVING: f"{excess_consumption} * {area} * {params['price']}",
        BONUS: bonus,
        SCORE: round_half_up_sql(
            f"try_divide({gain_per_m2} * {bonus}, {cost_per_m2})", 4
        ),
    }


def renovation_cost(
    assumptions: Assumptions | None = DEFAULT_ASSUMPTIONS,
    label: str = LABEL,
    area: str = AREA,
) -> Column:
    """Estimate the renovation cost in euros. Only F and G dwellings need renovation; others get null."""
    return F.expr(build_metric_expressions(assumptions, label, area)[COST]).alias(COST)


def rental_gain(assumptions: Assumptions | None = DEFAULT_ASSUMPTIONS) -> Column:
    """Return the annual rent preserved by renovating the dwelling."""
    return F.expr(build_metric_expressions(assumptions)[RENT]).alias(RENT)


def energy_gain(assumptions: Assumptions | None = DEFAULT_ASSUMPTIONS) -> Column:
    """Return the annual cost of consumption above target; negative for a dwelling already below it."""
    return F.expr(build_metric_expressions(assumptions)[SAVING]).alias(SAVING)


def urgency_bonus(assumptions: Assumptions | None = DEFAULT_ASSUMPTIONS) -> Column:
    """Return the score multiplier for G dwellings, which are already banned, or 1 for any other label."""
    return F.expr(build_metric_expressions(assumptions)[BONUS]).alias(BONUS)


def priority_score(assumptions: Assumptions | None = DEFAULT_ASSUMPTIONS) -> Column:
    """Return the urgency-weighted annual gain per euro of renovation cost, to four decimals; null if the cost is zero.

    Gains and cost are all proportional to area, so the score is computed per square metre and depends
    only on label and consumption. Any label other than G, including null, is scored at the F rate.
    """
    return F.expr(build_metric_expressions(assumptions)[SCORE]).alias(SCORE)


def is_scorable() -> Column:
    """Return whether a certificate has a positive area and a non-null consumption."""
    return F.expr(SCORABLE_PREDICATE)


def is_poor_label(label: str = LABEL) -> Column:
    return F.col(label).isin(*POOR_LABELS)


def is_label_g() -> Column:
    return F.col(LABEL) == "G"


def label_for_consumption(consumption: Column) -> Column:
    """Map consumption to an energy label. Boundary values get the worse label, except that 420 is F."""
    case_expr = F.when(consumption > MAX_CONSUMPTION_BY_LABEL["F"], "G")
    for label in "ABCDE":
        case_expr = case_expr.when(consumption < MAX_CONSUMPTION_BY_LABEL[label], label)
    return case_expr.when(consumption.isNotNull(), "F")


def ban_start_date() -> Column:
    """Return the start date of the dwelling's letting ban, or null if its label has no ban."""
    return F.coalesce(
        *[
            F.when(F.col(LABEL) == label, F.lit(ban_date))
            for label, ban_date in LETTING_BAN_DATES.items()
        ]
    )
