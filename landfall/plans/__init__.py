"""End-to-end jobs and analytic queries over the landed datasets.

Every public function taking ``(spark, data_dir)`` reads the tables of one
landing area (``brokers``, ``installations``, ``products``,
``iot_messages``, ``sales_ledger``, each a Parquet file in ``data_dir``) and
returns a DataFrame.  Jobs that write output put it under a fresh folder of
the session's shared root and return what they read back.
"""
