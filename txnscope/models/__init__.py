"""Fraud classifiers on MLlib: feature preparation, scaling, fitting, tuning and persistence."""
