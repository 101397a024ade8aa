"""loanbook: a Spark-native lending-risk and payment-monitoring pipeline.

Raw loan files land as text, are cleaned into typed staging tables, modelled into a star schema with a
shared calendar, checked by declared data tests, and monitored for payment anomalies in batch and on
streams. Every job is a DataFrame plan; see README.md for the catalogue.
"""

__version__ = "0.1.0"
