"""paddock: a Spark-native warehouse and analytics toolkit for motor-racing results.

The package turns raw, export-shaped result tables (CSV or Parquet) into a
star-schema warehouse, checks that warehouse, profiles the raw sources and
answers championship, team, circuit, pit-stop and winner-age questions.
Everything is expressed as DataFrame / Spark SQL plans so that Catalyst and
adaptive execution choose the physical strategy.

Layout:
    functions/   column expressions (parsing, labels, exact rounding)
    operators/   reusable DataFrame operators (dense keys, histograms, ...)
    sources/     reading raw sources, the snapshot table store, JDBC export
    plans/       the dimensional build, analytics, profiling and checks
    streaming/   Structured Streaming versions of the incremental jobs
    jobs         one runnable job per query, taking (spark, source_dir)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
