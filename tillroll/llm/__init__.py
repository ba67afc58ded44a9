"""Preparing training text on Spark: scans, filters, de-duplication, mixing, encoding.

Each module holds one operator. An operator takes a DataFrame, reads only the
columns it is told to (identifier and text), and gives a defined result for
null or empty texts and empty tables.
"""
