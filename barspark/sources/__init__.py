"""Readers for the raw inputs, and the tables that the jobs write."""
