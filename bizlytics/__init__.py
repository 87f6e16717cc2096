"""Business analytics on Spark DataFrames.

Four domains share one toolkit:

* ``bizlytics.loyalty`` - restaurant sales, menu and loyalty-scheme members.
* ``bizlytics.delivery`` - pizza order lines, courier trips and ingredient lookups.
* ``bizlytics.subscriptions`` - plan-change events of a video subscription service.
* ``bizlytics.weekly`` - a retailer's weekly sales feed.

Analyses are functions from DataFrames (plus keyword parameters) to a lazy DataFrame;
nothing runs until the caller triggers an action.  Each domain also has a ``jobs``
module whose functions take ``(spark, data_dir)``, read the raw tables from that folder
and return the analysis result.  Shared building blocks live in ``functions`` (column
expressions), ``operators`` (DataFrame shapes), ``sources`` (reads and writes),
``streaming`` (incremental jobs) and ``plans`` (physical-plan checks).
"""

__version__ = "0.1.0"
