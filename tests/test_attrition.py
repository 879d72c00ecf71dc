"""The branch forecast: what happened against plain pandas, and its skill against a constant share."""

from __future__ import annotations

import pandas as pd
import pytest

from arbor.plans.attrition import branch_attrition_forecast
from arbor.plans.hierarchy import toplines


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_losses_are_counted_and_forecast_better_than_by_their_share(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = branch_attrition_forecast(spark, path).toPandas()
    members = toplines(spark, path).select("campaign", "id", "topline_id").toPandas()
    ordinal = pd.read_parquet(f"{path}/campaign_calendar.parquet").set_index("campaign").campaign_id.to_dict()
    present = {(ordinal.get(c), i) for c, i in zip(members.campaign, members.id)}
    known = {n for n, _ in present}
    following = members.campaign.map(lambda c: ordinal[c] + 1 if c in ordinal else None)
    members["lost"] = [float((n, i) not in present) if n in known else None for n, i in zip(following, members.id)]
    newest = sorted(members.campaign.unique())[-26:]
    held = members[members.campaign.isin(newest) & members.topline_id.notna()]
    want = held.groupby(["campaign", "topline_id"]).lost.agg(["size", lambda x: x.sum(min_count=1)])
    found = got.set_index(["campaign", "topline_id"]).sort_index()
    assert list(found.index) == [(c, int(t)) for c, t in want.index]
    assert list(found.members) == list(want["size"])
    assert list(found.lost.astype(float).fillna(-1)) == list(want.iloc[:, 1].fillna(-1))
    assert found.expected_lost.between(0, found.members).all()
    if found.lost.sum() >= 100:
        share = members[members.campaign < newest[0]].lost.mean()
        seen = found[found.lost.notna()]
        error = ((seen.expected_lost - seen.lost) ** 2).sum()
        assert error <= 0.9 * ((seen.members * share - seen.lost) ** 2).sum()


def test_later_campaigns_do_not_change_a_forecast(spark):
    from pyspark.sql import functions as F

    from arbor.plans.attrition import member_examples, with_leaving_chance

    codes = [201901 + n for n in range(8)]
    periods = spark.createDataFrame([(c, n) for n, c in enumerate(codes)], "campaign bigint, campaign_id bigint")
    rows = [(c, i, 1, 1 if i % 4 == 0 and n == i % 7 else 9) for i in range(600) for n, c in enumerate(codes) if i % 4 or n <= i % 7]
    frame = spark.createDataFrame(rows, "campaign bigint, id bigint, topline_id bigint, logins bigint")
    activity = frame.select("campaign", "id", "logins", F.lit(5).alias("brochures"), F.lit(0).alias("overdue"))
    chances = []
    for last in (codes[5], codes[7]):
        known = F.col("campaign") <= last
        examples = member_examples(frame.where(known), activity.where(known), periods)
        scored = with_leaving_chance(examples, [c for c in codes[5:] if c <= last]).where(F.col("campaign") == codes[5])
        chances.append({r.id: r.chance for r in scored.collect()})
    assert chances[0] == chances[1]
    assert min(c for i, c in chances[0].items() if i % 4 == 0 and i % 7 == 5) > 0.5 > max(c for i, c in chances[0].items() if i % 4)
    nothing = with_leaving_chance(member_examples(frame.limit(0), activity, periods), [])
    assert nothing.count() == 0
