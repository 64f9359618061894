"""Taxi demand by time and location."""
