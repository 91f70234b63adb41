"""glassbox: explain and audit classifiers over whole Spark tables.

Every operator takes DataFrames and returns DataFrames (or Columns for
row-wise transforms), so explanations, robustness tests and calibration
reports run as ordinary Spark jobs over complete tables of records, texts,
tensors and images.

Subpackages:

* ``functions`` - Column expressions: text tokenisation, keyed hashing,
  rewrite rules, array maths, path parsing, and small numpy helpers used
  inside Arrow batches (PNG decoding, resizing, segmentation).
* ``sources`` - readers and writers: tables, CSV, manifests, image files.
* ``operators`` - DataFrame operators: cleaning, scoring, metrics,
  sampling, perturbation, training, permutation importance, partial
  dependence, integrated gradients, local surrogates, image preparation.
* ``plans`` - end-to-end jobs that read a folder of tables and run one
  analysis each.
* ``streaming`` - incremental review scoring with Structured Streaming.
"""

__version__ = "0.1.0"
