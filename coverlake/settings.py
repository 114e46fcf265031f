"""Deployment settings. Connection details and secrets are read here and never hard-coded."""

import os
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A setting read from the Spark configuration, falling back to an environment variable."""

    key: str
    variable: str

    def get(self, spark: SparkSession) -> str | None:
        return spark.conf.get(self.key, None) or os.environ.get(self.variable) or None

    def of_connection(self, name: str) -> "Setting":
        """Return this JDBC setting scoped to a named connection, e.g. ``...jdbc.<name>.url``."""
        env_var = self.variable.replace("JDBC_", f"JDBC_{name.upper()}_")
        return Setting(self.key.replace("jdbc.", f"jdbc.{name}."), env_var)

    def __str__(self) -> str:
        return f"{self.key} (or {self.variable})"


JDBC_URL = Setting("spark.coverlake.jdbc.url", "COVERLAKE_JDBC_URL")
JDBC_USER = Setting("spark.coverlake.jdbc.user", "COVERLAKE_JDBC_USER")
JDBC_PASSWORD = Setting("spark.coverlake.jdbc.password", "COVERLAKE_JDBC_PASSWORD")
JDBC_CLASS = Setting("spark.coverlake.jdbc.class", "COVERLAKE_JDBC_CLASS")
JDBC_CONNECTIONS = Setting(
    "spark.coverlake.jdbc.connections", "COVERLAKE_JDBC_CONNECTIONS"
)

# JSON specifying each table's partition column for parallel reads; see sources.database.
JDBC_SLICES = Setting("spark.coverlake.jdbc.slices", "COVERLAKE_JDBC_SLICES")

# Set to 'true' to make large CSV files splittable. Input values must not contain line breaks.
CSV_ONE_LINE_ROWS = Setting(
    "spark.coverlake.csv.oneLineRows", "COVERLAKE_CSV_ONE_LINE_ROWS"
)

# Spark redacts keys that contain "token" from its logs.
TOKEN_SALT = Setting("spark.coverlake.token.salt", "COVERLAKE_TOKEN_SALT")
