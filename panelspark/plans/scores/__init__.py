"""Evaluation reports for scores logged by external models."""
