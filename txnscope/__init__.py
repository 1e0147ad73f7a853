"""txnscope: Spark jobs for crypto-wallet transaction risk data.

The package loads landed comma-delimited transaction files into a typed
processed table (in batch or as files arrive), reports on every load,
profiles and samples the data, and computes risk and sales reports.

Layout:

* ``txnscope.schema``      table schemas, column lists and fixed value lists
* ``txnscope.functions``   column expressions (strict number parsing, domain checks)
* ``txnscope.sources``     readers and writers for landed files and tables
* ``txnscope.operators``   DataFrame -> DataFrame building blocks and reports
* ``txnscope.plans``       whole jobs over a folder of input tables
* ``txnscope.streaming``   Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
