"""Temporary views over the derived tables, for ad-hoc Spark SQL.

``register_views(spark, root)`` registers:

* ``observations``: the typed observation table, one row per distinct line;
* ``stations``: one row per listed station id with its last listed name;
* ``readings``: the reading table, one row per station and minute with the highest reading.

The views are plans, not copies: each query re-reads the input tables, and Spark prunes the
columns and pushes the filters a query needs into those reads.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from obsflow.plans.keyed import reading_rows
from obsflow.plans.observations import parse_observations
from obsflow.plans.stations import dedupe_stations


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the derived tables under ``root`` as temporary views; returns their names."""
    views = {
        "observations": parse_observations(spark, root),
        "stations": dedupe_stations(spark, root),
        "readings": reading_rows(spark, root),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
