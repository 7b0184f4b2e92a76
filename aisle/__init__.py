"""aisle: retail sales analytics as Spark DataFrame operators.

Sub-packages:

* ``aisle.sources``   - typed readers for the raw sales sources and the sinks
                        that write partitioned or replaceable tables.
* ``aisle.functions`` - column expressions shared by the operators (exact
                        rounding of ratios, ISO weeks, UTC hours, surrogate keys).
* ``aisle.operators`` - ``DataFrame -> DataFrame`` operators: sales reports,
                        data-quality audit, star schema, KPIs and their checks,
                        governance and landing-feed monitoring.
* ``aisle.streaming`` - Structured Streaming loads of the point-of-sale feed.
* ``aisle.plans``     - jobs that read a folder of source tables, run the
                        operators and write their outputs.
"""

__version__ = "0.1.0"
