"""epiframe: cohort and time-series surveillance analytics on Spark.

The package turns weekly hospitalisation and death feeds, daily laboratory
test feeds, daily hospital capacity feeds and fetched portal pages into
analysis tables: incidence ratios between vaccination groups, counterfactual
("everyone vaccinated") event counts and the reductions they imply,
population and event shares, trailing-window test totals and positivity,
validation reports and chart-ready tables.

Every analysis is a ``DataFrame -> DataFrame`` function built from Spark's
built-in column expressions, so Catalyst plans it and the work runs on the
executors. Jobs that write tables live in :mod:`epiframe.jobs` and
:mod:`epiframe.streaming`.
"""

__version__ = "0.1.0"
