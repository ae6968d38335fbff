"""ledgerhouse: a Spark-native ERP warehouse.

Raw change feeds from two ERP systems (Sage, SAP) and a custom stock system are
staged into bronze with an envelope, conformed into canonical silver tables,
loaded into a Kimball star (gold), served through views, and watched by
pipeline-health diagnostics. Every step is a DataFrame-to-DataFrame function so
Catalyst plans the whole chain; only the pipeline module writes tables.
"""

__all__ = ["session"]
