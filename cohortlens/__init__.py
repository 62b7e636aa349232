"""cohortlens: customer segmentation and campaign propensity scoring on Spark.

Transactions become ten features per customer; customers are grouped with
K-Means or DBSCAN; segments are measured, profiled, named and projected; one
class-balanced logistic regression is fitted per segment; customers are
scored and ranked into propensity deciles.  Every step is a DataFrame
operation, and models and metrics are ordinary tables.
"""

__version__ = "0.1.0"
