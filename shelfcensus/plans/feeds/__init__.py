"""Analyses of price and user changes over time, based on the change feeds."""
