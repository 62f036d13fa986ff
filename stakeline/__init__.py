"""stakeline: sportsbook and casino analytics on Apache Spark.

The library turns versioned change logs of players, betslips, money transfers,
casino play, bonus grants and first deposits (plus catalogue snapshots) into
daily serving marts, player segments and date-range reports.  Every operator is
a function from DataFrames to a DataFrame, so Catalyst plans the whole job and
nothing passes through the Spark driver.

Layout
------
``sources``    reading raw tables, incremental landing, snapshots, exports
``functions``  column expressions shared by the operators
``operators``  generic building blocks: current state, calendars, rolling
               windows, exact ranking, shares
``plans``      the domain marts and reports
``streaming``  Structured Streaming upkeep of current state and daily marts
``jobs``       entry points of the form ``job(spark, base_dir)`` that read a
               folder of tables and return one report DataFrame
"""

__version__ = "0.1.0"
