"""Spark jobs for Darwin Core occurrence records.

The package turns harvested occurrence snapshots, trait measurements, archive
files and identifier links into checklists, collections, record links and
identifier rankings. Every job is a chain of DataFrame operations built from
Spark's own expressions, so Catalyst can prune columns, push filters to the
Parquet scan and plan the shuffles.

Layout:

* ``functions``: Column builders (coordinates, dates, names, traits, areas, links).
* ``operators``: DataFrame to DataFrame steps that the jobs share.
* ``sources``: table readers, archive and CSV line readers, writers and publishing.
* ``plans``: the jobs themselves, each taking a session and a data folder.
* ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
