"""courtside: a Spark-native batch pipeline for basketball box-score data.

Raw CSV files land as Parquet tables; box scores and player biographies are
cleaned into a fact table and a player dimension, joined into one wide serving
table, published partitioned by team and sorted by points, and summarised into
scoring, shooting, career-length and age metrics. Everything runs as Spark
DataFrame plans built from built-in expressions.
"""

__version__ = "0.1.0"
