"""areastat: census-style statistics over geographic areas, as Spark jobs.

The package joins wide survey measure tables to county, ZIP-area (ZCTA) and
tract shapes, selects areas by state or by intersection with uploaded GeoJSON
boundaries, cleans survey values, tags boundaries and questions with US states,
builds and searches a catalog of variables, turns recorded language-model
replies into data extracts and writes map-ready GeoJSON.

Layout:

* ``sources``   - readers and writers: measure tables, shape layers, boundary
  documents, the column catalog, the saved variable index, GeoJSON output.
* ``functions`` - column expressions: cleaning, WKT/GeoJSON geometry,
  descriptions, vectors, reply parsing.
* ``operators`` - DataFrame operators: the spatial join, state and ZIP filters,
  gazetteer lookups, state tagging, nearest-neighbour search, aggregates.
* ``plans``     - whole jobs over a folder of tables, one function per job.
* ``streaming`` - Structured Streaming versions of the question and tagging jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
