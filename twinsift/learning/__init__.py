"""Evaluate and improve matching using record pairs labelled in clerical review."""
