"""Physical-plan properties that matter at scale: pushdown, pruning, no quadratic joins."""

from tests.conftest import table_dir
from tidewater.plans import forum, market


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_extract_pushes_the_bound_into_the_scan(spark):
    plan = _plan(forum.post_incremental_extract(spark, table_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at," in plan


def test_lookup_is_a_semi_join_without_cartesian_products(spark):
    plan = _plan(forum.forum_lookup(spark, table_dir("sf0.01")))
    assert "LeftSemi" in plan and "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_asof_operators_use_no_range_or_nested_loop_join(spark):
    root = table_dir("sf0.01")
    for df in (market.merge_trades_quotes(spark, root), market.quote_interval_join(spark, root), market.trade_quote_forward_fill(spark, root)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_asof_summary_needs_no_sort_based_aggregate(spark):
    plan = _plan(market.trade_asof_quote(spark, table_dir("sf0.01")))
    assert "SortAggregate" not in plan and "Window" in plan
