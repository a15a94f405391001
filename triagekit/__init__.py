"""triagekit: classify support conversations at scale and measure how well it works.

The library is a set of DataFrame -> DataFrame operations plus jobs that wire
them together:

* ``functions``  column expressions (label cleaning, text tidying, reply parsing)
* ``sources``    declared table schemas, CSV and JSON readers and writers, sinks
* ``operators``  predictions, evaluation reports, taxonomy compilation, sampling,
                 call accounting and distributed ranking
* ``backends``   the language-model interface and the model-call stage
* ``plans``      runnable jobs, one per report or pipeline step
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
