"""beatgrid: music-catalog analytics on Spark.

The library turns landed web-API responses (playlist pages, artist profiles,
name searches, top tracks and audio features) into raw text tables, types them
into playlist, artist and track dimensions, and publishes reports over them.
Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so Catalyst plans, prunes and distributes the work.

Subpackages:

* ``sources``   -- declared schemas, readers and writers (tables, CSV, snapshots)
* ``functions`` -- column expressions (integer text, labels, dates, JSON checks)
* ``operators`` -- the data work: responses, extraction, cleaning, dimensions,
  reports, history, networks and models
* ``streaming`` -- Structured Streaming forms of the landing-table jobs
* ``plans``     -- layer jobs that write tables in dependency order, and the
  ready-made reports that read a folder of tables
"""

__version__ = "0.1.0"
