"""beatgrid: a Spark pipeline for public-safety open data.

Landed API records of street-level crimes, stop-and-search events, police
forces and crime categories are cleaned into silver tables, one current row
per record, and summarised into gold marts: monthly trends, map heatmaps,
street rankings, outcome distributions, search-outcome shares and the
co-occurrence of searches and crimes on the same street and month.

Packages:
  functions  column expressions (parsing, defaults, rounding, labels)
  operators  DataFrame -> DataFrame steps (cleaning, merging, marts, checks)
  sources    reading and writing tables, raw JSON and API responses
  plans      multi-step jobs that store tables (bronze, silver, gold, ingest)
  streaming  Structured Streaming versions of the refresh and count jobs
  jobs       entry points taking (spark, tables_dir)
"""

__version__ = "0.1.0"
