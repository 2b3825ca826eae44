"""mixcert: strength models with stated uncertainty and the approval of recipes by
their reliability, expressed as Spark DataFrame jobs.

Subpackages:

* ``sources``   – declared-schema readers and cleaning of the raw tables.
* ``functions`` – Column-level building blocks (features, keyed randomness,
  normal distribution functions, equal-width binning).
* ``operators`` – DataFrame-in, DataFrame-out operators (profiling, data
  preparation, Bayesian linear regression, sparse Gaussian process, posterior
  diagnostics, scoring, validation, decisions, trust region, costing).
* ``plans``     – composed jobs with the ``(spark, data_dir)`` signature.
* ``streaming`` – Structured Streaming versions of ingestion and certification.
"""

__version__ = "0.1.0"
