"""Duplicate-person adjudication for a multi-tenant health-plan person index, on Spark.

Given member identity histories from every tenant database and a queue of
suspected duplicate pairs, the jobs confirm pairs with exact and phonetic
rules, carry attributes across confirmed pairs for a second pass, weigh
claims, primary-care and coverage evidence for the rest, and produce MERGE,
IGNORE and DELETE lists with the evidence for each decision. Audits search the
whole population for duplicates the queue missed.
"""

__version__ = "0.1.0"
