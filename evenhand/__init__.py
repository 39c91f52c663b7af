"""evenhand: measure and reduce the bias of binary classifiers with Spark.

The package is organised by what each part does:

- ``functions``: ``Column`` builders (label coding, group tagging, safe rates,
  the threshold grid, stable hashing).
- ``sources``: table readers, text-file ingestion with quarantine, report writers.
- ``operators``: DataFrame-in, DataFrame-out building blocks (confusion counts,
  fairness metrics, ROC and threshold search, reweighing, splits, encoders,
  profiling, scalers and model trainers).
- ``plans``: end-to-end jobs over a folder of tables, one function per report.
- ``streaming``: incremental jobs over arriving score rows.
"""

__version__ = "0.1.0"
