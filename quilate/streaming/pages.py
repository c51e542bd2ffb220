"""Streaming job that inlines images into incoming pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, isnotnull

from quilate.core.scratch import materialize, scratch_path
from quilate.operators.images import (
    REWRITTEN_PAGES_SCHEMA,
    extract_img_refs,
    rewrite_pages,
)
from quilate.operators.pages import (
    find_pages,
    resolve_available_paths,
    find_used_output_numbers,
)
from quilate.sources.buckets import (
    bucket_count,
    list_bucket_folders,
    collect_key_hashes,
    write_buckets,
)
from quilate.sources.tables import read_folders
from quilate.streaming.jobs import StreamingJob
from quilate.streaming.tables import AppendTable

_FILES_PER_BUCKET = 2000


class PathBucketedTable:
    """A one-time copy of a static table, bucketed by path so that lookups can prune buckets."""

    def __init__(self, df: DataFrame) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema.toDDL()
        self._folder = scratch_path(self._spark, "lookup")
        write_buckets(
            df, self._folder, "path", bucket_count(df.count(), _FILES_PER_BUCKET)
        )

    def near(self, df: DataFrame, path_column: str) -> DataFrame:
        """Read only the buckets that the paths in ``path_column`` hash to."""
        hashes = collect_key_hashes(df.filter(isnotnull(path_column)), path_column)
        folders = list_bucket_folders(self._spark, [self._folder], hashes)
        return read_folders(self._spark, self._schema, folders)


class InliningStream(StreamingJob):
    """Inlines images from a static file table into incoming ``(path, content)`` pages.

    The files and the output names already in use are bucketed once, when the job is created. A page
    and its outcomes are stored in the same row, so they are written atomically.
    """

    def __init__(self, spark: SparkSession, root: str, files_df: DataFrame) -> None:
        super().__init__(spark, root)
        self.files = PathBucketedTable(files_df)
        self._taken = PathBucketedTable(materialize(find_used_output_numbers(files_df)))
        self._pages = AppendTable(spark, f"{root}/pages", REWRITTEN_PAGES_SCHEMA)

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        pages_df = find_pages(batch_df)
        refs_df = materialize(extract_img_refs(pages_df), "tags")
        output_paths_df = resolve_available_paths(
            pages_df, self._taken.near(pages_df, "path")
        )
        files_df = self.files.near(refs_df, "resolved_path")
        self._pages.append(
            rewrite_pages(pages_df, refs_df, files_df, output_paths_df), batch_id
        )

    def result(self) -> DataFrame:
        return self._pages.read().drop("outcomes")

    def outcomes(self) -> DataFrame:
        """Return the inlining outcome of every image tag processed so far."""
        return self._pages.read().select("path", inline("outcomes"))
