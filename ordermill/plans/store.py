"""Publishing tables safely and keeping the run ledger.

A table is a folder of versions ``v00000001``, ``v00000002``, ... Each new
state is written to a new version folder; readers take the highest version
whose ``_SUCCESS`` marker exists, so a failed or interrupted write is never
seen and the previous state stays readable. Nothing is overwritten in place,
which also means a job never reads and overwrites the same folder.

The ledger is an append-only Parquet folder with one row per run.
"""

from __future__ import annotations

import datetime as _dt
import re
import secrets
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schema import RUN_COLUMNS, RUNS, SALES, SALES_COLUMNS

_VERSION = re.compile(r"^v(\d{8})(?:_(.*?))?(?:\.[0-9a-f]{8})?$")


def version_name(number: int, tag: str = "") -> str:
    """Folder name for one attempt to publish a version.

    Every attempt has a name of its own, so what a failed one left behind
    never stands in the way of the next; readers skip folders without marker.
    """
    return f"v{number:08d}" + (f"_{tag}" if tag else "") + f".{secrets.token_hex(4)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class VersionedTable:
    """A table published as immutable version folders under ``root``.

    ``base`` is an existing table (read-only) that serves as the state before
    the first version is published, so a job can start from a stored table
    without copying it.

    Each version may carry a short tag in its folder name (for example the
    last feed file it includes), which resumable jobs use as their progress mark.
    """

    def __init__(self, spark: SparkSession, root: str, schema=SALES, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base = base
        self._published: set[str] = set()

    def versions(self) -> list[tuple[int, str, str]]:
        """Published versions as (number, tag, path), oldest first."""
        out = []
        for name in list_names(self.spark, self.root):
            m = _VERSION.match(name)
            # A published version stays published, so its marker is looked for only once.
            if m and (name in self._published or path_exists(self.spark, f"{self.root}/{name}/_SUCCESS")):
                self._published.add(name)
                out.append((int(m.group(1)), m.group(2) or "", f"{self.root}/{name}"))
        return sorted(out)

    def current(self) -> tuple[int, str, str] | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is not None:
            return self.spark.read.schema(self.schema).parquet(cur[2])
        if self.base is not None:
            base = self.spark.read.parquet(self.base)
            return base.select(
                *[
                    (F.col(f.name) if f.name in base.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in self.schema.fields
                ]
            )
        return self.spark.createDataFrame([], self.schema)

    def has_tag(self, tag: str) -> bool:
        """Whether a published version carries ``tag`` (used to skip a replayed step)."""
        return any(t == tag for _, t, _ in self.versions())

    def publish_parts(self, parts: dict[str, DataFrame], tag: str = "") -> str:
        """Write several DataFrames as one version (subfolders), committed together.

        The version's ``_SUCCESS`` marker is created only after every part is
        written, so readers see all parts or none.
        """
        cur = self.current()
        number = (cur[0] if cur else 0) + 1
        path = f"{self.root}/{version_name(number, tag)}"

        def write(part: tuple[str, DataFrame]) -> None:
            part[1].write.mode("errorifexists").parquet(f"{path}/{part[0]}")

        # Small parts take longer to plan than to write, so they are written side by side.
        with ThreadPool(max(1, len(parts))) as pool:
            pool.map(inheritable_thread_target(self.spark)(write), parts.items())
        fs, p = _fs(self.spark, f"{path}/_SUCCESS")
        fs.create(p, False).close()
        return path

    def read_part(self, name: str, schema) -> DataFrame:
        """One part of the current multi-part version (empty when nothing is published)."""
        cur = self.current()
        if cur is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{cur[2]}/{name}")

    def publish(self, df: DataFrame, tag: str = "") -> str:
        """Write ``df`` as the next version; it becomes current only when the write commits."""
        cur = self.current()
        number = (cur[0] if cur else 0) + 1
        path = f"{self.root}/{version_name(number, tag)}"
        df.write.mode("errorifexists").parquet(path)
        return path


class Ledger:
    """Append-only run ledger in a Parquet folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def append(self, rows: DataFrame) -> None:
        rows.select(*RUN_COLUMNS).write.mode("append").parquet(self.root)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], RUNS)
        return self.spark.read.schema(RUNS).parquet(self.root)


def new_run_id(now: _dt.datetime) -> str:
    """Run id ``job_YYYYMMDDHHMMSS_<6 hex>``."""
    return f"job_{now.strftime('%Y%m%d%H%M%S')}_{secrets.token_hex(3)}"


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def run_row(
    spark: SparkSession,
    run_id: str,
    status: str,
    triggered_by: str,
    started_at: _dt.datetime,
    completed_at: _dt.datetime | None,
    extracted: int = 0,
    transformed: int = 0,
    loaded: int = 0,
    valid: int = 0,
    invalid: int = 0,
    score: float = 0.0,
    duration: float = 0.0,
    error: str | None = None,
    issues: list[str] | None = None,
) -> DataFrame:
    """One ledger row as a DataFrame."""
    return spark.createDataFrame(
        [
            (
                run_id,
                status,
                triggered_by,
                started_at,
                completed_at,
                int(extracted),
                int(transformed),
                int(loaded),
                int(valid),
                int(invalid),
                float(score),
                float(duration),
                error,
                list(issues or []),
            )
        ],
        RUNS,
    )


def as_sales(df: DataFrame) -> DataFrame:
    """Project onto the order-table columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SALES.fields]).select(
        *SALES_COLUMNS
    )
