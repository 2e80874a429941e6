"""Shared business rules: model assumptions, scope, budget, label thresholds and letting bans."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date
from decimal import Decimal

LABELS = ("A", "B", "C", "D", "E", "F", "G")
POOR_LABELS = ("F", "G")

# Upper consumption bound for each label, in kWh per square metre per year. G is unbounded.
MAX_CONSUMPTION_BY_LABEL = {"A": 70, "B": 110, "C": 180, "D": 250, "E": 330, "F": 420}

# First day on which a dwelling with the label may no longer be let.
LETTING_BAN_DATES = {"G": date(2025, 1, 1), "F": date(2028, 1, 1)}

# Default start date for renovation planning.
PLANNING_DATE = date(2026, 1, 1)


@dataclass(frozen=True)
class Assumptions:
    """Model parameters used to compute all costs, gains and scores."""

    cost_g: float = 800.0  # renovation cost for a G dwelling, EUR per square metre
    cost_f: float = 500.0  # renovation cost for an F dwelling, EUR per square metre
    rent: float = 18.0  # EUR per square metre per month
    target_conso: float = (
        150.0  # consumption after renovation, kWh per square metre per year
    )
    price: float = 0.25  # EUR per kWh
    bonus_g: float = 1.5  # urgency weight of G, which is already banned

    def __post_init__(self) -> None:
        if not all(map(math.isfinite, astuple(self))):
            raise ValueError(f"Assumptions must be finite numbers: {self}")
        if self.cost_g <= 0 or self.cost_f <= 0:
            raise ValueError(
                f"Works must have a cost, since the score divides by it: {self}"
            )


@dataclass(frozen=True)
class Scope:
    """The subset of the open data to load. Defaults to labels F and G in the Paris region."""

    labels: Sequence[str] = POOR_LABELS
    departments: Sequence[str] = ("75", "77", "78", "91", "92", "93", "94", "95")


@dataclass(frozen=True)
class Budget:
    """Renovation budget: a fixed amount in ``euros`` if set, otherwise a ``share`` of the total cost."""

    share: float = 0.1
    euros: float | None = None

    def amount(self, total_cost: Decimal | None) -> Decimal:
        """Return the budget in euros, rounded down to the cent, given the total renovation cost."""
        unrounded = (
            (total_cost or 0) * Decimal(str(self.share))
            if self.euros is None
            else Decimal(str(self.euros))
        )
        return Decimal(math.floor(unrounded * 100)).scaleb(-2)


DEFAULT_ASSUMPTIONS = Assumptions()
PARIS_REGION = Scope()
DEFAULT_BUDGET = Budget()
