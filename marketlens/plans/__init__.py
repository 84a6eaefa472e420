"""Named analyses and jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
jobs also write their outputs to a fresh folder under the session's shared
checkpoint directory and return what they wrote.
"""
