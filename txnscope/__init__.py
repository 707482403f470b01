"""txnscope: payment and fraud analytics on Apache Spark.

The package turns landed payment messages and warehouse loads into layered
tables (bronze, silver, gold), windowed KPIs, rule-based risk scores with
per-user velocity, warehouse models, data-quality reports, MLlib fraud
classifiers and retrieval-backed explanations.  Every operator is a
``DataFrame -> DataFrame`` function that runs on batch tables and, where
it makes sense, on Structured Streaming DataFrames.
"""

__version__ = "0.1.0"
