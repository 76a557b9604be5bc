"""Queries that fit a model to the feedback: weights, effects, classifiers, segments and forecasts."""
