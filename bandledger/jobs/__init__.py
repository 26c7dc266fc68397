"""Runnable jobs. Each reads its inputs, applies the ``plans`` transforms and returns a DataFrame.

Common arguments:

* ``data_dir`` is the directory of input tables.
* ``output_dir``, for jobs that accept it, is the directory to publish to. If omitted, the job does
  a dry run: it executes every step but writes to the shared scratch directory. The ``compute_``
  functions return the same rows without writing anything.
* ``stored_dir`` is the output directory of a previous run. If set, the job reads its upstream
  tables from there instead of recomputing them from the inputs.
"""
