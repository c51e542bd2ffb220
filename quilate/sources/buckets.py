"""Hash-bucketed Parquet storage, so that key lookups read only a few files.

Each bucket is a folder named ``of<num_buckets>=<bucket_id>``. Bucket counts are powers of two, so
the same set of key hashes can prune a dataset with any bucket count.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod

from quilate.core.folders import ReadOnlyPath
from quilate.sources.sinks import RECORD_COMPRESSION

_FEWEST, _MOST = 16, 1 << 16
_ROWS_PER_BUCKET = 2_000_000


def bucket_count(total_size: int, bucket_size: int = _ROWS_PER_BUCKET) -> int:
    """Return a power-of-two bucket count. Both sizes use the same unit, rows by default."""
    return min(max(1 << (total_size // bucket_size).bit_length(), _FEWEST), _MOST)


def get_bucket_id(key_col: str, num_buckets: int = _MOST) -> Column:
    """Return the bucket ID: the hash of the key modulo ``num_buckets``."""
    return pmod(F.hash(key_col), lit(num_buckets))


def collect_key_hashes(df: DataFrame, key_col: str) -> list[int]:
    """Collect the distinct key hashes to the driver; there are at most 65,536."""
    return df.agg(collect_set(get_bucket_id(key_col))).first()[0]


def write_buckets(
    df: DataFrame,
    path: str,
    key_col: str,
    num_buckets: int,
    pre_partitioned: bool = False,
) -> None:
    """Write the rows bucketed and sorted by key. A hot key's bucket is split across several files.

    Set ``pre_partitioned`` to skip the shuffle if the rows are already partitioned by bucket.
    """
    bucket_col = f"of{num_buckets}"
    bucketed_df = df.withColumn(bucket_col, get_bucket_id(key_col, num_buckets))
    partitioned_df = (
        bucketed_df if pre_partitioned else bucketed_df.hint("rebalance", bucket_col)
    )
    sorted_df = partitioned_df.sortWithinPartitions(bucket_col, key_col)
    sorted_df.write.parquet(
        path, partitionBy=bucket_col, compression=RECORD_COMPRESSION
    )


def list_bucket_folders(
    spark: SparkSession, paths: Sequence[str], key_hashes: Collection[int] | None = None
) -> list[str]:
    """List the bucket folders under ``paths``, pruned to those matching ``key_hashes`` if given."""
    buckets_by_count: dict[int, set[int]] = {}
    folders = []
    for path in paths:
        for name in ReadOnlyPath(spark, path).child_names():
            if match := re.fullmatch(r"of(\d+)=(\d+)", name):
                num_buckets, bucket_id = map(int, match.groups())
                if key_hashes is not None and num_buckets not in buckets_by_count:
                    buckets_by_count[num_buckets] = {
                        key_hash % num_buckets for key_hash in key_hashes
                    }
                if key_hashes is None or bucket_id in buckets_by_count[num_buckets]:
                    folders.append(f"{path}/{name}")
    return folders
