"""The transit jobs and analyses, composed from the generic operators.

Every public function named like a job takes ``(spark, source_dir)``: the folder holding
the saved responses and bronze tables as ``<table>.parquet``. Jobs that write create a
fresh table folder under the session's shared working folder and return the rows they
committed, read back from storage.
"""
