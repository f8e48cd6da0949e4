"""Cyclone exposure windows and their association with missing reports."""
