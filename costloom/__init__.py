"""Bill-of-materials costing, price reconciliation and workload diagnostics on PySpark."""

__version__ = "0.1.0"
