"""Spark-native analytics for bank and card ledgers of many users.

Every operator is a lazy ``DataFrame -> DataFrame`` function. Analyses run per
scope, normally ``(user_id, currency)``, so one job serves every user at once.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
