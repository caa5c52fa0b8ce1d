"""nutrispark: food-nutrition pipelines on Spark.

Reference foods and packaged-product records are cleaned and merged into one enriched food
table (``plans.staging``); the warehouse (``plans.warehouse``), the property graph
(``plans.graph``), reports (``plans.analytics``, ``plans.recipes``), the edit feed
(``plans.edits``), audits (``plans.quality``), similarity searches (``plans.similarity``),
models (``plans.learning``) and streams (``streaming.jobs``) all start from it. Every query
is a function of ``(spark, data_root)`` returning a DataFrame; ``python -m nutrispark`` runs
the jobs from the command line.
"""
