"""wxfines: enrich traffic fines with the weather of their postal code and day, on Spark.

The package is organised by role:

* ``sources``   - readers for the raw feed tables and writers for the published records.
* ``functions`` - column expressions (trimming, address keys, number coercion, dates, JSON).
* ``operators`` - DataFrame-to-DataFrame transforms: parsing, geocoding, weather state,
  enrichment, reports and sketches.
* ``plans``     - end-to-end batch jobs and one callable per named query.
* ``streaming`` - Structured Streaming jobs (weather upsert, address memo, enrichment).
"""

__version__ = "0.1.0"
