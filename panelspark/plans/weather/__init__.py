"""Imputation and quality checks for monthly weather per province."""
