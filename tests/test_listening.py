"""Sessions, recommendations, spans and spellings against plain versions."""

import datetime
import random

from listenlake import jobs
from listenlake.plans import recommend, spans
from listenlake.plans.spellings import near_spellings
from tests.conftest import data_dir


def test_recommendations_are_new_to_the_listener_and_complete(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/listen_feed.parquet").where("run_date < '20240601'")
    played = recommend.played_tracks(feed)
    tracks = played.select("track_id").distinct().count()
    rows = jobs.recommend_tracks(spark, data_dir("sf0.01")).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_name, []).append((r.rank, r.track_id, r.score))
    heard = {}
    for r in played.collect():
        heard.setdefault(r.user_name, set()).add(r.track_id)
    assert by_user.keys() == heard.keys()
    for user, listed in by_user.items():
        listed.sort()
        assert [rank for rank, *_ in listed] == list(range(1, min(10, tracks - len(heard[user])) + 1))
        assert len({t for _, t, _ in listed}) == len(listed) and not heard[user] & {t for _, t, _ in listed}
        assert all(a[2] >= b[2] for a, b in zip(listed, listed[1:]))


def test_most_played_list_is_each_listeners_first_unplayed_tracks(spark):
    rng = random.Random(1)
    tracks = [f"t{i:03}" for i in range(150)]
    # Made-up tastes: one listener has played all but three tracks, one only the first ones, others a random part.
    played = {"all": set(tracks) - {"t003", "t077", "t149"}, "first": set(tracks[:70]), "one": {"t149"}}
    played |= {f"u{i}": set(rng.sample(tracks, rng.randrange(1, 140))) for i in range(12)}
    rows = [(u, t) for u, heard in played.items() for t in heard]
    listeners = {t: sum(t in heard for heard in played.values()) for _, t in rows}
    order = sorted(listeners, key=lambda t: (-listeners[t], t))
    found = recommend.most_played_tracks(spark.createDataFrame(rows, "user_name string, track_id string")).collect()
    expected = {(u, k, t) for u, heard in played.items() for k, t in enumerate([t for t in order if t not in heard][:10], 1)}
    assert {(r.user_name, r["rank"], r.track_id) for r in found} == expected and len(found) == len(expected)


def test_learned_recommendations_hit_nearly_as_often_as_the_simple_list(spark):
    found = {r.list: r.hits for r in jobs.recommendation_hits(spark, data_dir("sf0.01")).collect()}
    assert found["learned"] >= 0.7 * found["most_played"] > 0


def test_a_feed_without_listeners_has_no_recommendations(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/listen_feed.parquet").where("user_name IS NULL")
    assert recommend.recommend_tracks(feed).count() == 0


def test_spans_count_each_listener_once_and_follow_new_listens(spark):
    rng = random.Random(2)
    day = lambda n: datetime.date(2024, 1, 1) + datetime.timedelta(days=n)
    rows = [(f"u{rng.randrange(12)}", day(rng.randrange(60))) for _ in range(150)]
    old, added = rows[:100], rows[100:]
    table = lambda r: spark.createDataFrame(r, "user_id string, date date")
    summary = spans.updated_return_days(spans.return_days(table(old)), table(old), table(added))
    assert sorted(map(str, summary.collect())) == sorted(map(str, spans.return_days(table(rows)).collect()))
    asked = [(day(a), day(b)) for a in range(-2, 62, 7) for b in range(a - 1, 64, 5)]
    found = spans.active_users_any_span(summary, spark.createDataFrame(asked, "first_day date, last_day date")).collect()
    assert {tuple(r) for r in found} == {(a, b, len({u for u, d in rows if a <= d <= b})) for a, b in asked}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_spellings_equal_all_pairs(spark):
    rng = random.Random(9)
    letters = "abé漢 "
    edit = lambda s, i, x: rng.choice([s[:i] + x + s[i:], s[:i] + s[i + 1 :], s[:i] + x + s[i + 1 :]])
    names = {"".join(rng.choices(letters, k=rng.randrange(7, 14))) for _ in range(40)}
    for _ in range(300):
        name = rng.choice(sorted(names))
        names.add(edit(name, rng.randrange(len(name)), rng.choice(letters)))
    names = sorted(n for n in names if n)
    rows = [(a, t) for a in ("Artist X", "Artist Y") for t in names] + [(None, names[0]), ("Artist X", None), ("Artist X", names[3])]
    found = near_spellings(spark.createDataFrame(rows, "artist_name string, track_name string")).collect()
    long = [n for n in names if len(n) >= 8]
    pairs = {(a, b, distance(a, b)) for a in long for b in long if a < b and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2}
    expected = {("track", artist, *pair) for artist in ("Artist X", "Artist Y") for pair in pairs}
    expected.add(("artist", "", "Artist X", "Artist Y", 1))
    assert {tuple(r)[:5] for r in found} == expected and len(found) == len(expected) and len(pairs) > 100
    doubled = [r for r in found if r.kind == "track" and r.artist_name == "Artist X" and names[3] in (r.name_a, r.name_b)]
    assert all((r.rows_a if r.name_a == names[3] else r.rows_b) == 2 for r in doubled)


def test_near_spellings_broadcast_no_names(spark):
    # A broadcast passes through the driver, with every name cut up many times.
    rows = spark.createDataFrame([("Artist X", "A made-up track"), ("Artist Y", "A made-up tracks")], "artist_name string, track_name string")
    found = near_spellings(rows)
    assert found.count() == 1
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
