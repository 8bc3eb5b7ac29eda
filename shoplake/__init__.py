"""shoplake: a Spark-native clickstream warehouse for online-shop event logs.

Raw CSV event logs are loaded tolerantly into a staging table, then refined
into day-partitioned layers:

* raw (``ods_events_raw``): valid funnel events plus the ``dt`` day column,
* clean (``dwd_events_clean``): parsed time, split category, priced purchases,
* user-day (``dws_user_behavior``): per user and day counts and spend,
* funnel (``ads_funnel_daily``): per day distinct viewers, carters, buyers.

Analyses (page views, spending ranks, session outcomes, sales breakdowns,
retention, data-quality checks) run on those layers with built-in DataFrame
operations only.  Every transform is a ``DataFrame -> DataFrame`` function, so
it runs on stored tables or straight from a source.
"""

__version__ = "0.1.0"
