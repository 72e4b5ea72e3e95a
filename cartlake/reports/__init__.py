"""Analytical reports on a snapshot. Each takes a SparkSession and the snapshot folder, and returns a DataFrame.

Like the metrics, reports count every exported order, order line and review row, including duplicates. Unlike
the metrics, they deduplicate customer, product and order lookups, and exclude infinite amounts from sums.
"""
