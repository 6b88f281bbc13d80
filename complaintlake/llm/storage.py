"""Where the operators keep what they compute once and read several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from complaintlake.session import new_workspace, session_conf


def _saved(df: DataFrame, path: str) -> DataFrame:
    # Nothing reads the shuffles behind a stored table again, so they don't stay on disk.
    with session_conf(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a new Parquet table in the cluster's shared folder and reads it back.

    The table ends the lineage: a lost executor costs the tasks that read it,
    not the jobs that made it. It also hides how the table was partitioned: a
    join to aggregated rows then shuffles both sides anew, which lets adaptive
    execution split the rows of a frequent key over several tasks. The schema is
    passed on, so empty tables work.
    """
    return _saved(df, new_workspace(df.sparkSession, label))


class Steps:
    """Stored tables of one run that later ones replace, so that the run only keeps on disk what it still reads."""

    def __init__(self):
        self._made: list[tuple[DataFrame, str]] = []

    def stored(self, df: DataFrame, label: str) -> DataFrame:
        """Like ``stored``; the table can be removed."""
        path = new_workspace(df.sparkSession, label)
        self._made.append((_saved(df, path), path))
        return self._made[-1][0]

    def remove(self, *tables: DataFrame) -> None:
        """Removes tables that were stored here, once everything made of them is stored too."""
        for table, path in [made for made in self._made if any(made[0] is t for t in tables)]:
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self._made = [made for made in self._made if made[0] is not table]
