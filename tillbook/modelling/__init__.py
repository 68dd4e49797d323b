"""Demand models: training examples, fitting, evaluation, storage and scoring."""
