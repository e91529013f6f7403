from daily_rollup.operators.views import preview_rows, sql_over_view
from tests.builders import observations_df, reading


def test_sql_over_view_binds_parameters(spark):
    obs = observations_df(spark, [reading("a", 1.0, obs_id=1), reading("a", 3.0, obs_id=2), reading("b", 5.0, obs_id=3)])
    out = sql_over_view(
        obs, "readings_view", "SELECT branch_name, AVG(temp) AS t FROM readings_view WHERE temp > :low GROUP BY branch_name",
        {"low": 2.0},
    )
    assert sorted(tuple(r) for r in out.collect()) == [("a", 3.0), ("b", 5.0)]
    again = sql_over_view(obs.limit(1), "readings_view", "SELECT COUNT(*) AS n FROM readings_view")
    assert again.first()["n"] == 1


def test_preview_orders_nulls_first_and_limits(spark):
    names = ["b", None, "a", "가", "B", "c"]
    obs = observations_df(spark, [reading(n, 1.0, obs_id=i) for i, n in enumerate(names)])
    out = [r["branch_name"] for r in preview_rows(obs.select("branch_name"), 4, ["branch_name"]).collect()]
    assert out == [None, "B", "a", "b"]
    assert preview_rows(obs, 20).count() == len(names)
