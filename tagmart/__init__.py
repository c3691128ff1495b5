"""tagmart: a Spark-native analytics mart for tagged question-and-answer data.

Raw posts, answers, users and tags are cleaned into a star schema, tag
combinations are canonicalised, activity is rolled up by tag and day, and the
results feed acceptance rankings, year-over-year trends, quantile profiles,
a named-metric query layer, lookback refreshes and data-quality checks.

Every model is a plain function from DataFrames to a DataFrame, so Catalyst
plans each query end to end.
"""

__version__ = "0.1.0"
