"""campaignlens: campaign-performance analytics on Apache Spark.

The library reads a customer master, a campaign plan, per-customer funnel
rows and attributed shop transactions, checks their keys and grain, and
reports funnel rates, net revenue, order value, cost per conversion and
return on ad spend per campaign, plus the report, cleaning, pricing,
approximate and streaming jobs built on the same tables.

Layout:

* ``functions``  -- column expressions (dates, money, rounding, ratios, names)
* ``sources``    -- table readers, file sinks, catalog tables, workbooks
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks
* ``plans``      -- whole jobs that read a folder of tables: ``job(spark, data_dir)``
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
