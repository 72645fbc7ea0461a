"""The jobs and reports, one package per subject.

In each package ``queries`` offers every report as a function of a session and a data folder, and
``sql`` states the exactly defined ones again in DuckDB SQL, for the tests to compare with.
"""
