"""campaignlens: campaign, conversion and session analytics as Spark DataFrame jobs.

Every public function takes and returns DataFrames, so analyses compose with
``DataFrame.transform`` and are planned by Catalyst end to end.  Modules:

* ``sources``    - table schemas, readers and the JSON event parser
* ``functions``  - column expressions shared by the jobs (time, labels)
* ``operators``  - reusable skew-safe building blocks (sessionization,
                   gap-free numbering, interval sweeps)
* ``plans``      - the analyses themselves, one function per result table
* ``streaming``  - Structured Streaming versions of the event jobs
"""

__version__ = "0.1.0"
