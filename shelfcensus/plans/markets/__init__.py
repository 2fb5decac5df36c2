"""Analyses that combine prices with user demographics."""
