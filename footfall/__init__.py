"""Shop foot-traffic analytics on Spark.

Wi-Fi probes log every phone they hear. This package turns those sightings
into visits and derives the shop's time series from them: foot traffic,
entries and entry rate, departures, dwell time, bounce and deep-visit rates,
new and returning customers, visit cycle and customer activity.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; only ``sources``, ``plans`` and ``streaming`` touch
paths.
"""

__version__ = "0.1.0"
