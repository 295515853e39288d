"""churnlens: subscriber-churn analytics on Spark.

The package cleans subscriber data, prepares model features, trains and
compares classifiers, scores whole customer bases and arriving upload files,
explains scores, recommends retention actions and reports on risk, segments,
trends, experiments and revenue at risk.  Every operator is a DataFrame to
DataFrame function, so Catalyst plans the work and the cluster runs it.

Sub-packages:

* ``functions``  - Column builders (rule score, bands, playbook, parsing, hashing).
* ``sources``    - table readers, CSV sinks, model store and shared work folders.
* ``operators``  - DataFrame operators (view, analytics, batches, features, ...).
* ``plans``      - multi-step jobs that write results (seeding, rescoring, training).
* ``streaming``  - Structured Streaming jobs over arriving log rows and uploads.
* ``queries``    - one ``(spark, data_dir)`` callable per named report.
"""

__version__ = "0.1.0"
