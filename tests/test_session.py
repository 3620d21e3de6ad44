"""Where working tables and lasting results go."""

import os
import subprocess
import sys
import textwrap

import pytest

from reusekit.operators import similarity
from reusekit.plans import catalog
from reusekit.session import RESULTS_SETTING, checkpoint_root, materialize, results_dir


class _ClusterWithoutFolder:
    """Stands in for a session on a cluster that names no checkpoint folder; the address is made up."""

    master = "spark://cluster-head:7077"
    sparkContext = conf = property(lambda self: self)

    def getCheckpointDir(self):
        return None

    def get(self, key, default=None):
        return default


def test_a_cluster_without_a_shared_checkpoint_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_ClusterWithoutFolder())


def test_a_plain_local_session_runs_the_reuse_analysis(data_root, tmp_path):
    script = textwrap.dedent("""
        import sys
        from reusekit.plans import catalog
        from reusekit.session import build_session, checkpoint_root
        spark = build_session("local[4]")
        assert spark.conf.get("spark.checkpoint.dir", None) is None
        assert checkpoint_root(spark) == checkpoint_root(spark)
        print("proposals:", catalog.reuse_proposals(spark, sys.argv[1]).count())
    """)
    # An empty configuration folder, so that no machine-wide setting names a checkpoint folder.
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path)}
    env["PYTHONPATH"] = os.pathsep.join(sys.path)
    folder = os.path.join(data_root, "sf0.001")
    done = subprocess.run([sys.executable, "-c", script, folder], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split("proposals:")[1]) > 0


@pytest.fixture
def lasting(spark, tmp_path):
    spark.conf.set(RESULTS_SETTING, str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset(RESULTS_SETTING)


def test_results_have_a_lasting_place_only_if_one_is_named(spark, lasting):
    assert results_dir(spark, "outbox") == os.path.join(lasting, "outbox")
    spark.conf.unset(RESULTS_SETTING)
    assert results_dir(spark, "outbox") != results_dir(spark, "outbox")


def test_a_second_run_replaces_its_own_part_of_the_stored_results(spark, data_root, lasting):
    folder = os.path.join(data_root, "sf0.001")
    stored = {"stock_surplus": "snapshots/surplus", "reuse_proposals": "proposals", "report_outbox": "outbox/reuse_reports"}
    for name, path in stored.items():
        first = getattr(catalog, name)(spark, folder).count()
        assert getattr(catalog, name)(spark, folder).count() == first > 0
        assert spark.read.parquet(os.path.join(lasting, path)).count() == first, name


def test_the_ledger_carries_over_to_the_next_run(spark, data_root, lasting):
    folder = os.path.join(data_root, "sf0.001")
    once = sorted(map(tuple, catalog.ledger_after_append(spark, folder).collect()))
    assert sorted(map(tuple, catalog.ledger_after_append(spark, folder).collect())) == once
    assert any(newly_added for _, newly_added in once)


def test_the_similar_item_search_leaves_out_stored_exclusions(spark, data_root, lasting):
    folder = os.path.join(data_root, "sf0.001")
    before = {(r.item_code, r.candidate_code) for r in catalog.similar_items(spark, folder).collect()}
    catalog.rejected_substitute_pairs(spark, folder)
    pair = sorted(before)[0]
    (run,) = os.listdir(os.path.join(lasting, "excluded-pairs"))
    spark.createDataFrame([pair], "item_code bigint, sub_item_code bigint").write.mode("append").parquet(
        os.path.join(lasting, "excluded-pairs", run))
    after = {(r.item_code, r.candidate_code) for r in catalog.similar_items(spark, folder).collect()}
    assert before - after == {pair}


def test_exclusions_do_not_use_up_the_candidates_of_one_size(spark):
    codes = range(1, 31)
    dims = spark.createDataFrame([(c, 1, 2, 3) for c in codes], "item_code bigint, x int, y int, z int").selectExpr(
        "item_code", *[f"cast({axis} as decimal(38,6)) {axis}" for axis in "xyz"])
    found = similarity.nearest_candidates(
        spark.createDataFrame([(1, "A B")], "item_code bigint, family string"), dims,
        spark.createDataFrame([("A B", c) for c in codes], "family string, candidate_code bigint"), dims,
        k=3, exclude_self=True,
        excluded=spark.createDataFrame([(1, c) for c in range(2, 21)], "item_code bigint, sub_item_code bigint"),
    )
    assert sorted(r.candidate_code for r in found.collect()) == [21, 22, 23]


def test_an_empty_intermediate_keeps_its_columns(spark):
    assert materialize(spark.range(0).selectExpr("id", "id + 1 AS next")).columns == ["id", "next"]
