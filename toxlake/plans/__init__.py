"""Named jobs: each function takes ``(spark, data_dir)`` and returns one DataFrame.

``data_dir`` is the folder holding one Parquet file per input table.  Jobs
that store tables write them under a new run folder inside the session's
shared checkpoint folder (see :func:`toxlake.session.run_folder`).
"""
