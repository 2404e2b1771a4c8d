"""Spark-native feature engineering and age-group prediction for phone users.

The library turns raw user tables (labels, device profiles, behaviour counters,
installed-app lists, an app-usage log and an app catalog) into per-user
features, trains boosted-tree models on stratified folds and votes a label for
every test user. Every step is a DataFrame job, so the same code runs on a
laptop and on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
