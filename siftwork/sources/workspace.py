"""Durable checkpoints and versioned job outputs on storage shared by all executors."""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from functools import reduce
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession

from siftwork.session import map_concurrently
from siftwork.sources.csv_output import write_csv

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
VERSION_DIGITS = 6
COLUMN_GROUP_PREFIX = "columns_"
VERSION_GLOB = "v" + "[0-9]" * VERSION_DIGITS + "*"

log = logging.getLogger(__name__)


def get_shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`. A local session without one uses its warehouse."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/siftwork-shared"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """The versioned output directory of a job: `<root>/<name>/v000001`, `v000002` and so on.

    Nothing is ever overwritten or deleted. Every write creates a new version, which is committed
    by a `_SUCCESS` marker. Readers therefore never see partial writes, a job can read one
    version while writing the next, and an interrupted job resumes from its last committed stage.
    Only one job may write to a workspace at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_shared_root(spark)}/siftwork-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _glob(self, pattern: str) -> list[str]:
        fs, path = _get_fs_and_path(self.spark, self.path(pattern))
        return [status.getPath().toString() for status in fs.globStatus(path) or ()]

    def _mark(self, folder: str, marker: str) -> None:
        fs, path = _get_fs_and_path(self.spark, f"{folder}/{marker}")
        fs.createNewFile(path)

    def write_text(self, file_path: str, text: str) -> None:
        """Write a small text file, such as a manifest. The file must not already exist."""
        fs, path = _get_fs_and_path(self.spark, file_path)
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self, file_path: str) -> str:
        fs, path = _get_fs_and_path(self.spark, file_path)
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def finished(self, name: str) -> list[str]:
        """Return the paths of the committed versions of `name`, which may be a glob pattern."""
        return [
            marker.removesuffix("/_SUCCESS")
            for marker in self._glob(f"{name}/{VERSION_GLOB}/_SUCCESS")
        ]

    def latest(self, name: str) -> str | None:
        """Return the path of the latest committed version of `name`, or None if there is none."""
        return max(self.finished(name), key=_parse_version_number, default=None)

    def write(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new version of `name` with `write_fn`, commit it, and return its path."""
        version = 1 + max(
            map(_parse_version_number, self._glob(f"{name}/{VERSION_GLOB}")), default=0
        )
        folder = self.path(f"{name}/v{version:0{VERSION_DIGITS}d}")
        write_fn(folder)
        self._mark(folder, "_SUCCESS")
        log.info("wrote %s", folder)
        return folder

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame that reads the written files."""
        return self.spark.read.schema(df.schema).parquet(
            self.write(name, df.write.parquet)
        )

    def _write_groups(
        self,
        name: str,
        groups: Iterable[DataFrame],
        write_fn: Callable[[DataFrame, str], None],
    ) -> None:
        groups = iter(groups)
        head = list(islice(groups, 2))

        def write_all(folder: str) -> None:
            for index, group in enumerate(chain(head, groups), 1):
                write_fn(
                    group,
                    (
                        folder
                        if len(head) == 1
                        else f"{folder}/{COLUMN_GROUP_PREFIX}{index:0{VERSION_DIGITS}d}"
                    ),
                )

        self.write(name, write_all)

    def save_wide(self, name: str, groups: Iterable[DataFrame]) -> None:
        """Write column groups as one version of a table. Each group must have the same unique key as its first column."""
        self._write_groups(
            name, groups, lambda group, folder: group.write.parquet(folder)
        )

    def export_wide(self, name: str, groups: Iterable[DataFrame]) -> None:
        """Like `save_wide`, but write CSV. Multiple groups go to numbered subdirectories."""
        self._write_groups(name, groups, write_csv)

    def load(self, name: str) -> DataFrame | None:
        """Load the latest committed version of a table, joining its column groups. Return None if there is none."""
        if not (folder := self.latest(name)):
            return None
        group_paths = sorted(
            self._glob(f"{name}/{folder.rpartition('/')[2]}/{COLUMN_GROUP_PREFIX}*")
        ) or [folder]
        return reduce(
            lambda left, right: left.join(right, left.columns[0]),
            map(self.spark.read.parquet, group_paths),
        )

    def keep(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Run a resumable stage: load the table if it exists, otherwise build it with `build_fn` and save it."""
        saved_df = self.load(name)
        return self.save(name, build_fn()) if saved_df is None else saved_df

    def export(self, name: str, df: DataFrame) -> str:
        """Write `df` as CSV with a header and return the output path."""
        return self.write(name, lambda folder: write_csv(df, folder))

    def export_all(self, **tables: DataFrame) -> list[str]:
        """Export several tables concurrently, using each keyword as the table name."""
        return map_concurrently(
            self.spark, lambda named_table: self.export(*named_table), tables.items()
        )

    def publish(
        self, table_name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Write a new partitioned version and point the catalog table `table_name` at it. Older files are retained."""
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        self.write(
            table_name,
            lambda folder: writer.saveAsTable(
                table_name, "parquet", "overwrite", path=folder
            ),
        )
        return self.spark.table(table_name)


class Scratch:
    """Context manager that stores compressed intermediate tables in a temporary shared directory, deleted on exit.

    Results used after the `with` block must not depend on these tables, so checkpoint them or save them elsewhere.
    """

    def __init__(self, spark: SparkSession):
        self._workspace = Workspace(spark)
        self._folders = {}
        self._cached = set()

    def save(self, df: DataFrame) -> DataFrame:
        folder = self._workspace.path(uuid.uuid4().hex)
        df.write.parquet(folder)
        saved_df = self._workspace.spark.read.schema(df.schema).parquet(folder)
        self._folders[saved_df] = folder
        return saved_df

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a saved table, or one derived from it, until the context exits. Lost partitions are read again."""
        self._cached.add(df)
        return df.persist()

    def discard(self, saved_df: DataFrame) -> None:
        """Delete a table returned by `save` without waiting for the context to exit."""
        if saved_df in self._cached:
            self._cached.remove(saved_df.unpersist())
        self._remove(self._folders.pop(saved_df))

    def replace(self, previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Save the next state of an iteration, then discard the previous state, which it may depend on."""
        saved_df = self.save(next_df)
        self.discard(previous_df)
        return saved_df

    def _remove(self, scratch_dir: str) -> None:
        fs, path = _get_fs_and_path(self._workspace.spark, scratch_dir)
        fs.delete(path, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        for df in self._cached:
            df.unpersist()
        self._remove(self._workspace.root)


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("/v")[2])
