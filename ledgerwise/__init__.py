"""ledgerwise: customer-value analytics on Spark DataFrames.

From a purchase ledger the library cleans and profiles the data, summarises first
purchases and monthly revenue, builds recency / frequency / monetary features with a
time-split holdout, tunes boosted-tree models for spend and purchase probability,
explains them, and turns scores into ranked, exportable customer segments.

Every function takes and returns Spark DataFrames; nothing is collected to the
driver except scalars and tables whose size is bounded by a parameter.
"""

__all__ = ["schemas"]
