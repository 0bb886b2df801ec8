"""Spark jobs for a retail web shop shared by several tenants.

The package loads and exports the shop's relational tables, restricts every
table to the rows one tenant may see, migrates single-tenant data to a
tenant-keyed layout, reports on customers, orders and revenue, audits
isolation and integrity, and generates reproducible catalogues and orders.
Every job is a DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["model"]
