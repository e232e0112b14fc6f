"""headway: GTFS schedule and GTFS-Realtime analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``    – read landed feed tables, CSV files, zip archives and realtime snapshots.
* ``functions``  – column expressions shared by the jobs (strict number parsing, day letters, clock times).
* ``operators``  – DataFrame-to-DataFrame transforms: typed tables, timetable, realtime, lookups,
  integrity checks, export and feed-health reports.
* ``plans``      – whole jobs wired from the operators (warehouse rebuild, snapshot export, and one
  function per named report that reads a folder of landed tables).
* ``streaming``  – Structured Streaming versions of the realtime and lookup jobs.
"""

__version__ = "0.1.0"
