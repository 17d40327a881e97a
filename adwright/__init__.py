"""adwright: vehicle classified-ad processing on Spark DataFrames.

The package turns raw ad-search responses, ad detail payloads, ad topic
records and scraped listing pages into typed tables, suppresses repeated ad
sightings, keeps a live feed and an archive, answers filter, projection,
preview and paged-search queries over nested ad documents, and exports
selections as JSON lines, CSV, Parquet or Avro.

Layout:
  functions/  column-level helpers (JSON sizing, strict integer parsing,
              Avro binary encoding, HTML attribute extraction, URLs)
  operators/  DataFrame -> DataFrame operators (filters, projections,
              ordering, aggregates, decoding, listings, repeat suppression)
  sources/    table readers, collection scan, export sinks, page fetching
  plans/      end-to-end batch jobs that take (spark, base_dir)
  streaming/  Structured Streaming versions of the ingest and feed jobs
"""

__version__ = "0.1.0"
