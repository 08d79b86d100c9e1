"""Models of listening data: recommendations, skip prediction, segments, genres and embeddings.

Data that scales with the number of listeners or the catalogue size stays in DataFrames. Fitted
Spark ML models in this package have a fixed number of parameters.
"""
