"""Business reports computed from a landing folder or from staging, using the warehouse's business rules.

Reports aggregate order lines to a coarser grain as early as possible, and aggregate two facts to a
common grain before joining them to avoid fan-out. Reports that accept a
``StarSource`` can also read the stored warehouse.
"""
