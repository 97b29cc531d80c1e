"""Fitting, tuning, storing and applying MLlib classifiers."""
