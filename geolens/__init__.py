"""geolens: Spark-native analytics over a geotagged social activity log.

The library turns a log of messages, reactions and subscriptions plus a small
city lookup into location marts: each user's current city, visits, home city
and travel history; weekly and monthly activity per city; and nearby users who
share a channel but have never messaged each other.

Layout:

* ``sources``   -- typed readers for the city lookup and the nested event log,
                   quarantine of unusable rows, lake layout and merging of late
                   deliveries.
* ``functions`` -- column expressions: haversine distance, calendar buckets,
                   local wall-clock time, latest/first-row ordering keys.
* ``operators`` -- DataFrame -> DataFrame building blocks (geocoding,
                   trajectories, zone activity, social graph, data quality).
* ``plans``     -- end-to-end jobs that read tables from a folder and return
                   the finished DataFrame, and the mart writers.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
