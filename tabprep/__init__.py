"""tabprep: tabular feature engineering and classifier evaluation on Spark.

The library turns raw passenger manifests into evaluated binary predictions:
group-aware imputation, string-derived features, exact quantile binning,
ordinal, one-hot and target encoding, scaling, stratified cross-validation of
random forests, ROC analysis and fold-ensembled prediction.

Layout
------
- ``sources``   typed readers for the passenger tables, the raw CSV-line parser, sinks
- ``functions`` stateless ``Column`` expressions (titles, surnames, decks, bands)
- ``operators`` DataFrame operators and ``pyspark.ml`` stages (aggregates,
  imputers, binning, encoders, folds, ROC metrics, forests)
- ``plans``     end-to-end jobs; each public ``*_job(spark, data_dir)`` returns a DataFrame
- ``streaming`` Structured Streaming jobs that replay saved fitted state
"""

__version__ = "0.1.0"
