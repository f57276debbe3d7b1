"""Models for break risk scoring, record linkage, client segmentation and spec inference.

Training uses Spark aggregations with exact sums, so it produces the same model on any cluster.
"""
