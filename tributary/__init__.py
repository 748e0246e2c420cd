"""Spark-native sales warehouse: raw CRM and ERP extracts to a star schema.

Layers: ``sources`` (readers, CSV and extract-line parsing, table stores),
``functions`` (column rules), ``operators`` (reusable DataFrame operators),
``plans`` (clean layer, presentation layer, checks, reports, stored loads
and incremental refreshes),
``streaming`` (continuous extract ingestion) and ``jobs`` (runnable entry
points taking a session and a source folder).
"""
