"""The clinic reports: each is a function of ClinicTables returning a lazy DataFrame.

Every report also has ``.run(spark, location)``, which scans the eight tables stored
under ``location`` and computes the report with its default parameters.
"""
