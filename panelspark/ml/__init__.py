"""Stacked classifier, with its learners, validation and model explanations."""
