"""Ready-to-run jobs and reports over a directory of input tables.

Every public function in the `loads`, `audits`, `live`, `panels` and `reports` modules takes
`(spark, data_dir)` and returns a DataFrame. Those that write tables use a new working directory.
"""
