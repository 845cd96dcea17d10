"""Readers of the landed inputs: cube downloads, sheet rows, report text, web pages, projections."""
