"""Fitting, evaluating, saving and loading the regression models."""
