"""flowtriage: network-flow triage as Spark DataFrame jobs.

The package turns captured network flows into scored, explained and audited
detections.  Every step is a plain ``DataFrame -> DataFrame`` function so the
same code runs on a laptop (``local[*]``) and on a cluster, in batch or in
Structured Streaming:

* ``sources``    reading capture CSV lines, detection requests, splits, the
                 audit table and model bundles;
* ``operators``  cleaning, feature engineering, exact stratified sampling,
                 ATT&CK mapping, tree scoring, TreeSHAP, evaluation and the
                 monitoring queries over the audit log;
* ``functions``  ``Column`` helpers (pseudonyms, label trimming, number
                 formatting, severity);
* ``plans``      whole jobs that read a data folder and return a result;
* ``streaming``  the continuous detection and monitoring jobs.
"""

__version__ = "0.1.0"
