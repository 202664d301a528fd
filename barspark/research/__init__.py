"""Analyses for selecting symbols, stops and filters for strategies."""
