"""DataFrame transformations that are independent of storage paths and write no tables.

Top-level modules are generic; the subpackages contain the business logic for sheets, prices,
claims and telemetry.
"""
