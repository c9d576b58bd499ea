"""Session-level helpers: durable materialization, scratch locations, sized broadcasts.

Lineage is cut only with reliable checkpoints (files in ``spark.checkpoint.dir``)
or with tables written under the same shared folder, so a lost executor never
forces a recomputation that could renumber rows.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import config

_LOCAL_CHECKPOINT_ROOTS: dict[int, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one. Only a local-mode
    session without that setting gets a private temporary folder.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster session"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_CHECKPOINT_ROOTS:
        _LOCAL_CHECKPOINT_ROOTS[key] = tempfile.mkdtemp(prefix="carestar-")
    return _LOCAL_CHECKPOINT_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd-checkpoints")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and pin the result in reliable checkpoint storage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a compressed table, for large results that are read more than once."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_max_rows(spark: SparkSession) -> int:
    value = _conf(spark, config.BROADCAST_MAX_ROWS_CONF)
    return int(value) if value else config.BROADCAST_MAX_ROWS


# Row counts already taken, for as long as the DataFrame is in use.
_COUNTED: weakref.WeakKeyDictionary[DataFrame, int] = weakref.WeakKeyDictionary()


def row_count(df: DataFrame) -> int:
    """Row count of ``df``, counted once per DataFrame object."""
    if df not in _COUNTED:
        _COUNTED[df] = df.count()
    return _COUNTED[df]


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most the broadcast row bound (an explicit count)."""
    limit = broadcast_max_rows(df.sparkSession) if max_rows is None else max_rows
    return row_count(df) <= limit


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its counted size is within bounds.

    The count is an explicit size check, so a dimension that outgrows the
    bound falls back to a shuffled join instead of exhausting executor memory.
    ``df`` should be cheap to recompute (materialized or small lineage).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
