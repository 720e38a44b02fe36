"""Distributed MLlib classifiers, with cross-validation and hyperparameter search."""
