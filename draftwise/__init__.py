"""draftwise: match analytics and content-based champion recommendation on Spark.

The package is a set of DataFrame -> DataFrame operators (``draftwise.operators``),
Column -> Column helpers (``draftwise.functions``), readers and writers
(``draftwise.sources``), batch jobs over a folder of tables (``draftwise.plans``)
and incremental jobs over the match-delivery stream (``draftwise.streaming``).
Every operator handles all players in one lazy plan; none collects to the driver.
"""

__version__ = "0.1.0"
