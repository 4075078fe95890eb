"""Composed dataflows: the fact and dimension tables, the serving table and its metrics.

``courtside.plans.jobs`` runs each of them straight from a lake root.
"""
