"""The indicator catalog: available indicators, their rule templates, and backtests of those templates."""
