"""Named jobs and reports. Each public function takes (spark, base), where
``base`` is the folder holding the input tables as ``<name>.parquet``, and
returns a DataFrame; jobs that export also write their CSV run folder.
"""
