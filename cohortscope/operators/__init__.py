"""Cohort, CAC, LTV, summary, behaviour, quality and feed operators (DataFrame -> DataFrame)."""
