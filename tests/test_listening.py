import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from stridebeat import schemas, scratch
from stridebeat.functions.times import DAY_MS
from stridebeat.listening import duckdb_sql as sql
from stridebeat.listening import queries, recommendations, reports, sketches
from stridebeat.listening.audience import refresh_audience
from stridebeat.listening.recommendations import recommend_songs
from stridebeat.listening.segments import DAY_PARTS
from stridebeat.sinks import tables
from stridebeat.sources.datasets import read_dataset
from tests.support import assert_matches_sql, make_df, sorted_rows, query_name, sql_rows


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.top_songs_weekly, sql.TOP_SONGS_WEEKLY),
        (queries.plays_by_time_rollup, sql.PLAYS_BY_TIME_ROLLUP),
        (queries.session_summary, sql.SESSION_SUMMARY),
        (queries.user_level_history, sql.USER_LEVEL_HISTORY),
        (queries.weekly_retention, sql.WEEKLY_RETENTION),
        (queries.audience_kpis_refresh, sql.AUDIENCE_KPIS),
        (queries.upgrade_funnel, sql.UPGRADE_FUNNEL),
        (queries.next_song_transitions, sql.NEXT_SONG_TRANSITIONS),
        (queries.song_flow_rank, sql.SONG_FLOW_RANK),
    ],
    ids=query_name,
)
def test_query_matches_reference_sql(spark, data, query, expected):
    assert_matches_sql(query(spark, data), expected, data)


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_artist_listeners,
        queries.approx_frequent_songs,
        queries.listener_segments,
        queries.song_recommendations,
    ],
)
def test_approximate_and_ml_queries_return_no_rows_for_empty_input(
    spark, empty_data, query
):
    assert query(spark, empty_data).collect() == []


def test_late_plays_update_audience_kpis_when_failed_refresh_is_retried(
    spark, database, monkeypatch
):
    def refresh(*plays):
        events = [
            {"page": "NextSong", "userid": user, "ts": day * DAY_MS, "level": level}
            | {"log_date": date(2024, 11, 1)}
            for user, day, level in plays
        ]
        refresh_audience(make_df(spark, schemas.DELIVERED_EVENT, *events), database)

    def read_kpis():
        rows = sorted_rows(spark.table(f"{database}.audience_kpis"))
        return [
            ((day - date(1970, 1, 1)) // timedelta(1), *counts) for day, *counts in rows
        ]

    refresh(
        ("a", 37, "free"), ("b", 38, "free"), ("b", 100, "free"), ("c", 100, "paid")
    )
    late_plays = [("c", 10, "free"), ("a", 37, "paid")]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tables, "replace_rows", lambda *_: 1 / 0)
        refresh(*late_plays)
    assert read_kpis() == [
        (37, 1, 1, 1, 1, 0),
        (38, 1, 2, 2, 1, 0),
        (100, 2, 2, 2, 1, 1),
    ]
    refresh(*late_plays)
    assert read_kpis() == [
        (10, 1, 1, 1, 1, 0),
        (37, 1, 1, 2, 1, 1),
        (38, 1, 2, 2, 1, 0),
        (100, 2, 2, 2, 0, 1),
    ]


def test_funnel_stages_require_strictly_increasing_timestamps(spark):
    pages = ["NextSong", "Upgrade", "Submit Upgrade", "NextSong"]
    levels = ["free", None, None, "paid"]
    timestamps_by_user = {
        "all": (1, 2, 3, 4),
        "a": (1, 2, 3, 3),
        "b": (1, 2, 2, 4),
        "c": (1, 1, 3, 4),
    }
    events = [
        {"userid": user, "ts": ts, "page": page, "level": level}
        for user, timestamps in timestamps_by_user.items()
        for ts, page, level in zip(timestamps, pages, levels)
    ]
    funnel = reports.compute_weekly_funnel(make_df(spark, schemas.EVENT, *events))
    assert sorted_rows(funnel.drop("cohort_week")) == [(4, 3, 2, 1)]


def test_approx_artist_listeners_are_within_ten_percent(spark, data):
    estimated = sorted_rows(queries.approx_artist_listeners(spark, data))
    exact = sorted_rows(sql_rows(sql.EXACT_ARTIST_LISTENERS, data))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(2, exact_count / 10)


def assert_heavy_songs_found(rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {(row.artist, row.song): row.approx_plays for row in rows}
    assert len(estimates) == len(rows) and {row.total_plays for row in rows} == {total}
    assert {song for song, n in exact_counts.items() if n > 0.005 * total} <= set(
        estimates
    )
    assert all(
        0 <= n - exact_counts[song] <= 0.0005 * total for song, n in estimates.items()
    )


def test_approx_frequent_songs_finds_heavy_hitters(spark, data):
    exact_counts = {
        (artist, song): n for artist, song, n in sql_rows(sql.EXACT_SONG_PLAYS, data)
    }
    assert_heavy_songs_found(
        queries.approx_frequent_songs(spark, data).collect(), exact_counts
    )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    events = spark.range(0, 400_000, 1, 5).selectExpr(
        "'NextSong' AS page",
        "'é:1' AS artist",
        "CASE WHEN id % 3 = 0 THEN 'hit' WHEN id % 130 = 1 THEN 'edge' ELSE string(id) END AS song",
    )
    count_rows = events.groupBy("artist", "song").count().collect()
    exact_counts = {(artist, song): n for artist, song, n in count_rows}
    assert_heavy_songs_found(
        sketches.find_frequent_songs(events).collect(), exact_counts
    )


def test_segments_use_exact_day_part_shares(spark, data):
    segments = queries.listener_segments(spark, data)
    assert_matches_sql(segments.drop("segment"), sql.DAY_PART_SHARES, data)
    assert {row.segment for row in segments.collect()} <= set(range(8))


def test_segments_have_lower_inertia_than_largest_share_baseline(spark, sample_data):
    rows = queries.listener_segments(spark, sample_data).collect()
    points = np.array([[row[part] for part in DAY_PARTS] for row in rows])

    def compute_squared_distances(labels):
        """Return each point's squared distance to its assigned and nearest centroids."""
        clusters, cluster_index = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in clusters]
        )
        sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return sq_dists[np.arange(len(points)), cluster_index], sq_dists.min(axis=1)

    to_assigned, to_nearest = compute_squared_distances(
        np.array([row.segment for row in rows])
    )
    assert (
        to_assigned.sum()
        <= 0.8 * compute_squared_distances(points.argmax(axis=1))[0].sum()
    )
    assert (to_assigned == to_nearest).mean() >= 0.95


def group_suggestions_by_listener(df):
    recs_by_user = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.position):
        recs_by_user[row.userid].append(row)
    return recs_by_user


def test_recommends_up_to_ten_unplayed_songs_per_listener(spark, data):
    played_by_user = defaultdict(set)
    for user, *song in sql_rows(sql.SONGS_HEARD, data):
        played_by_user[user].add(tuple(song))
    all_songs = set().union(*played_by_user.values())
    recs_by_user = group_suggestions_by_listener(
        queries.song_recommendations(spark, data)
    )
    assert set(recs_by_user) <= set(played_by_user)
    for user, played_songs in played_by_user.items():
        rows, n_expected = recs_by_user[user], min(10, len(all_songs - played_songs))
        assert [row.position for row in rows] == list(range(1, n_expected + 1))
        assert (
            len({(row.artist, row.song) for row in rows} & (all_songs - played_songs))
            == n_expected
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_beat_popularity_baseline_on_synthetic_holdout(spark):
    rng = random.Random(0)
    train, holdout = {}, {}
    for listener in range(400):
        songs = [f"genre {listener % 5} song {n}" for n in rng.sample(range(25), 12)]
        train[str(listener)] = {*songs[2:], f"genre {rng.randrange(5)} song 99"}
        holdout[str(listener)] = set(songs[:2])
    events = [
        {"page": "NextSong", "userid": user, "artist": "Ash", "song": song}
        for user, songs in train.items()
        for song in sorted(songs)
    ]
    recs_by_user = group_suggestions_by_listener(
        recommend_songs(make_df(spark, schemas.EVENT, *events))
    )
    popular_songs = [
        song for song, _ in Counter(event["song"] for event in events).most_common()
    ]
    hits = sum(
        len({row.song for row in recs_by_user[user]} & holdout[user]) for user in train
    )
    baseline_hits = sum(
        len(
            set([song for song in popular_songs if song not in train[user]][:10])
            & holdout[user]
        )
        for user in train
    )
    assert hits > 0.5 * 2 * len(train) and hits > 3 * baseline_hits


def test_recommendations_are_personalised_with_few_listeners(spark):
    events = [
        {
            "page": "NextSong",
            "userid": str(user),
            "artist": "Ash",
            "song": f"{user % 2}:{song}",
        }
        for user in range(12)
        for song in range(6)
        if song != user // 2
    ]
    top_recs = recommend_songs(make_df(spark, schemas.EVENT, *events), k=1).collect()
    unplayed_by_user = {str(user): f"{user % 2}:{user // 2}" for user in range(12)}
    assert {row.userid: row.song for row in top_recs} == unplayed_by_user


def test_recommendations_beat_popularity_baseline_on_sample_holdout(spark, sample_data):
    holdout_predicate = "crc32(concat_ws(':', userid, artist, song)) % 5 = 0"
    events = read_dataset(spark, sample_data, "log_events").filter(
        "page = 'NextSong' AND userid <> '' AND artist IS NOT NULL AND song IS NOT NULL"
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    interactions = events.selectExpr(
        "userid", "artist", "song", holdout_predicate
    ).distinct()
    for user, *song, is_holdout in interactions.collect():
        (holdout if is_holdout else train)[user].add(tuple(song))
    recs = recommend_songs(events.filter(f"NOT {holdout_predicate}")).collect()
    listener_counts = Counter(song for songs in train.values() for song in songs)
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline_hits = sum(
        len(
            holdout[user].intersection(
                [song for song in popular_songs if song not in songs][:10]
            )
        )
        for user, songs in train.items()
    )
    hits = sum((row.artist, row.song) in holdout[row.userid] for row in recs)
    assert hits > 1.1 * baseline_hits


def make_play_events(spark, played_by_user):
    events = [
        {"page": "NextSong", "userid": user, "artist": "Ash", "song": song}
        for user, songs in played_by_user.items()
        for song in sorted(songs)
    ]
    return make_df(spark, schemas.EVENT, *events)


def test_candidates_are_scored_without_being_materialised(spark, monkeypatch):
    rng = random.Random(0)
    original_store = scratch._store
    row_counts = []
    played_by_user = {
        str(user): {str(n) for n in rng.sample(range(300), 15)} for user in range(100)
    }

    def store_spy(scope, df):
        stored = original_store(scope, df)
        row_counts.append(stored.count())
        return stored

    monkeypatch.setattr(scratch, "_store", store_spy)
    assert recommend_songs(make_play_events(spark, played_by_user)).count() == 100 * 10
    assert max(row_counts) <= 2 * 100 * 15


def test_recommends_top_scoring_candidates_for_any_history_size(
    spark, no_broadcast, monkeypatch
):
    rng = random.Random(0)
    original_factorise = recommendations._factorise
    factor_matrices = []
    played_by_user = {
        str(user): {str(n) for n in rng.sample(range(2500), n_songs)}
        for user, n_songs in enumerate([1, 20, 482, 483, 700, 1500, 2496, 2500])
    }

    def factorise_spy(pairs):
        factors = original_factorise(pairs)
        factor_matrices.extend(
            np.array([vector for _, vector in sorted_rows(df)]) for df in factors
        )
        return factors

    monkeypatch.setattr(recommendations, "_factorise", factorise_spy)
    recs_by_user = group_suggestions_by_listener(
        recommend_songs(make_play_events(spark, played_by_user))
    )
    # With so few listeners, all fall into the same groups and share one popularity ranking.
    listener_counts = Counter(
        song for songs in played_by_user.values() for song in songs
    )
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    user_factors, item_factors = factor_matrices
    for (user, songs), user_vector in zip(
        played_by_user.items(), user_factors, strict=True
    ):
        scores = dict(
            zip(
                sorted(listener_counts),
                (item_factors * user_vector).sum(axis=1),
                strict=True,
            )
        )
        candidates = set(popular_songs[: len(songs) + 30]) - songs
        top_songs = sorted(candidates, key=lambda song: (-scores[song], song))[:10]
        assert [row.song for row in recs_by_user[user]] == top_songs
        assert [row.score for row in recs_by_user[user]] == pytest.approx(
            [scores[s] for s in top_songs]
        )
