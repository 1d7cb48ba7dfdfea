"""Record matching and classification models learned from the data.

Spark aggregates the training data into counts, and the models are fitted to those. Integer counts
are exact, so models are independent of partitioning and predictions are deterministic.
"""
