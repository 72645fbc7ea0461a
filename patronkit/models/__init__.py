"""Model training, scoring and evaluation, using MLlib wherever it provides the algorithm."""
