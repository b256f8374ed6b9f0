"""paylens: card-payment analytics on Apache Spark.

Landed payment lines are cleaned into one typed row per transaction, audited
against data-quality rules and summarised into approval, decline, refund,
chargeback, ticket-size, loss and merchant-risk reports. Every operator is a
lazy ``DataFrame -> DataFrame`` transformation, so the same code runs on a
laptop and on a cluster; only sinks and the jobs in :mod:`paylens.plans`
start Spark actions.
"""

__version__ = "0.1.0"
