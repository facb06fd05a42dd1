"""Physical plans: pruned scans, no Python in the hot path, no single-task shuffles."""

import re

import pytest

from tagpulse.plans import posts, tags, timeline
from tests.oracle import data_dir

HOT = [tags.tag_counts, tags.top_tags, timeline.window_counts, timeline.hourly_counts, posts.pair_counts,
       posts.post_tags, timeline.velocity_previous, posts.pair_counts_by_text]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", HOT, ids=lambda f: f.__name__)
def test_hot_path_is_jvm_only_and_pruned(spark, fn):
    plan = _plan(fn(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    allowed = {"value:binary", "partition:int", "offset:bigint"}
    assert schemas and all(set(s.split(",")) <= allowed for s in schemas)
    assert "SinglePartition" not in plan


def test_rank_gathers_only_partition_sizes(spark):
    plan = _plan(tags.rank_tags(spark, data_dir("sf0.001")))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            below = " ".join(lines[i + 1:i + 4])
            assert "_part" in below and "count" in below, below


def test_summary_reads_the_tag_table_four_times(spark):
    plan = _plan(tags.analytics_summary(spark, data_dir("sf0.001"))).split("Initial Plan")[0]
    assert plan.count("FileScan parquet") <= 4


def test_top_tags_sketch_stays_in_the_jvm(spark):
    plan = _plan(tags.approx_top_tags(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "InPandas" not in plan
