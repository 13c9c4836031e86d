"""Build, score and audit commercial lead bases from taxpayer and billing tables on Spark."""

from leadsieve.rules import IncomeBand, Months, Rules

__all__ = ["IncomeBand", "Months", "Rules"]
