"""Spark jobs that decide which energy-inefficient homes to renovate first."""

from hearthplan.policy import Assumptions, Budget, Scope

__all__ = ["Assumptions", "Budget", "Scope"]
