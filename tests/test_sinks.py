"""Tests for CSV exports, keyed tables and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetpace import storage
from fleetpace.sinks.revisions import RevisedTable
from fleetpace.sinks.tables import read_table, write_table
from fleetpace.sources.schemas import STRING, LONG, schema
from tests.compare import assert_same_rows, collect_rows
from tests.rows import get_file_mtimes, create_df

TEXTS = [
    None,
    "",
    " ",
    " a ",
    "\\N",
    "a\r\nb",
    "a\rb",
    "\n",
    '"',
    '""',
    "\\",
    '\\"',
    "#a",
    "a,b",
]
SITES = [
    "",
    " ",
    "0412",
    "1e3",
    "null",
    "D'A/b %20:=&",
    "PÁTIO ",
    "pátio",
    "a[1]{2}*?+",
    "..",
]


def test_patch_overwrites_its_partitions_and_full_write_replaces_table(spark, output):
    def write_and_read(*rows, patch):
        df = create_df(spark, rows, "total long, name string")
        write_table(df, output, partition_by="name", patch=patch)
        return read_table(spark, output)

    write_and_read((1, "a"), (1, "b"), (1, None), patch=False)
    initial_mtimes = get_file_mtimes(output)
    write_and_read((2, "b"), (2, "c"), patch=True)
    assert_same_rows(
        write_and_read((3, "c"), patch=True), [(1, "a"), (2, "b"), (3, "c"), (1, None)]
    )
    assert_same_rows(write_and_read((4, "d"), patch=False), [(4, "d")])
    assert_same_rows(write_and_read((5, "a"), patch=True), [(4, "d"), (5, "a")])
    assert initial_mtimes.items() <= get_file_mtimes(output).items()


class TestRevisedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: create_df(spark, pairs, "name string, total long")

    @pytest.fixture
    def table(self, spark, output):
        return RevisedTable(spark, output, schema(name=STRING, total=LONG), ["name"], 3)

    def test_starts_empty(self, table):
        assert table.latest_revision() is None
        assert table.read().isEmpty()

    def test_reads_latest_revision_per_key(self, table, rows):
        table.write_snapshot(rows(("a", 0), ("b", 0), ("c", 0), (None, 0)), 0)
        table.upsert(rows(("a", 1), ("d", 1)), 1, removed=rows(("b", 0), ("c", 0)))
        table.upsert(rows(("a", 2), ("c", 2), (None, 2)), 2)
        assert_same_rows(table.read(), [("a", 2), ("c", 2), ("d", 1), (None, 2)])
        assert_same_rows(table.read(before=2), [("a", 1), ("d", 1), (None, 0)])

    def test_uncommitted_revision_is_ignored_and_can_be_retried(
        self, table, rows, output
    ):
        table.upsert(rows(("a", 0)), 0)
        uncommitted_dir = Path(output, "changes", "revision=1", "version=1")
        uncommitted_dir.mkdir(parents=True)
        (uncommitted_dir / "part-0.parquet").write_text("cut off by the test")
        assert (table.latest_revision(), collect_rows(table.read())) == (0, [("a", 0)])
        table.upsert(rows(("a", 1)), 1)
        assert collect_rows(table.read()) == [("a", 1)]

    def test_compacts_changes_without_modifying_existing_files(
        self, spark, table, rows, output
    ):
        table.upsert(rows(("a", 0), ("b", 0)), 0)
        initial_mtimes = get_file_mtimes(output)
        table.upsert(rows(("a", 1)), 1, removed=rows(("b", 0)))
        table.upsert(rows(("c", 2)), 2)
        assert_same_rows(
            read_table(spark, f"{output}/snapshots/revision=2"), [("a", 1), ("c", 2)]
        )
        assert_same_rows(table.read(), [("a", 1), ("c", 2)])
        assert collect_rows(table.read(before=2)) == [("a", 1)]
        assert initial_mtimes.items() <= get_file_mtimes(output).items()

    def test_compaction_rewrites_only_changed_partitions(self, spark, rows, output):
        table_schema = schema(name=STRING, total=LONG)
        table = RevisedTable(
            spark, output, table_schema, table_schema.names, 1, partition_by="name"
        )
        table.write_snapshot(rows(("a", 0), ("b", 0), ("c", 0), (None, 0)), 0)
        table.upsert(rows(("a", 1)), 1, removed=rows(("b", 0)))
        table.upsert(rows((None, 2)), 2)

        rewritten_partitions = Path(output).glob("snapshots/revision=1/*/name=*")
        assert [folder.name for folder in rewritten_partitions] == ["name=a"]
        assert_same_rows(
            table.read(), [("a", 0), ("a", 1), ("c", 0), (None, 0), (None, 2)]
        )
        assert collect_rows(table.read(only={"b", "c"})) == [("c", 0)]

    def test_table_without_key_is_append_only(self, spark, rows, output):
        table = RevisedTable(
            spark, output, schema(name=STRING, total=LONG), [], 2, "name"
        )
        for revision in (0, 1, 2, 2):
            table.upsert(rows(("a", 7)), revision)
        assert collect_rows(table.read()) == [("a", 7)] * 3


class TestSharedFolder:
    @staticmethod
    def session(master: str, conf: dict) -> SimpleNamespace:
        checkpoint_dirs = []
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    def test_uses_configured_folder_for_outputs_and_checkpoints(self):
        cluster_session = self.session(
            "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
        )
        assert storage.output_folder(cluster_session, None).startswith(
            "hdfs:///shared/"
        )
        assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///shared"

    def test_cluster_requires_configured_checkpoint_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            storage.shared_folder(self.session("yarn", {}))

    def test_local_mode_reuses_one_temporary_folder(self):
        local_session = self.session("local[2]", {})
        assert storage.shared_folder(local_session) == storage.shared_folder(
            local_session
        )


def test_size_estimates_stay_bounded_across_checkpointed_joins(spark):
    df = spark.range(3)
    for _ in range(10):
        df = storage.checkpoint(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 64
    assert_same_rows(df, [(0,), (1,), (2,)])
