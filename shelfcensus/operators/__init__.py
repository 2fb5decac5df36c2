"""Reusable DataFrame transformations that take column names as parameters.

All of them assume heavy skew: a single key may hold a third of the rows. They pre-aggregate, salt
or sub-partition hot keys, and never drop, cap or sample rows to avoid the skew.
"""
