"""sheetfold: consolidate batches of spreadsheet and CSV extracts, diagnose and profile them,
and run document summarisation and question answering as Spark jobs.

The library is organised by role:

* ``sheetfold.functions``  column expressions (cleaning, header rules, labels, prompts)
* ``sheetfold.sources``    readers for staged tables, raw landing files and uploaded documents
* ``sheetfold.operators``  DataFrame-to-DataFrame steps (schema gate, dedup, ledger, profiles...)
* ``sheetfold.sinks``      CSV, XLSX and text exports
* ``sheetfold.plans``      multi-output jobs that write tables and can resume
* ``sheetfold.streaming``  Structured Streaming variants of the batch jobs
"""

__version__ = "0.1.0"
