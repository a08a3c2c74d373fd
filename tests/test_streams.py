"""Streaming jobs: final tables against reference SQL, and restarts that must not double count."""

from datetime import datetime

import pytest

from quarry.plans import stream_jobs as jobs
from quarry.streaming import ratings_stream as rs

NAMES = ["ratings_ingest", "movie_rating_stats_stream", "daily_ratings_stream"]


def test_restart_and_replay_do_not_double_count(spark, odd, tmp_path):
    import shutil
    src = tmp_path / "src"
    src.mkdir()
    ratings = spark.read.parquet(f"{odd}/ratings.parquet").orderBy("ingested_at")
    first, second = ratings.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.parquet(str(src / "a"))
    members, movies = spark.read.parquet(f"{odd}/members.parquet"), spark.read.parquet(f"{odd}/movies.parquet")
    out = str(tmp_path / "out")
    rs.movie_stats(spark, str(src / "*"), members, movies, out)
    second.coalesce(1).write.parquet(str(src / "b"))
    rs.movie_stats(spark, str(src / "*"), members, movies, out)
    # Replaying the last batch (its output removed as if the sink had crashed) must give the same table.
    before = sorted(tuple(r) for r in rs.movie_stats_table(spark, out).collect())
    last = max(p.name for p in (tmp_path / "out" / "stats_deltas").iterdir() if p.name.startswith("batch="))
    shutil.rmtree(tmp_path / "out" / "stats_deltas" / last)
    commits = tmp_path / "out" / "_checkpoint" / "commits"
    last_commit = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for p in (last_commit, commits / f".{last_commit.name}.crc"):
        if p.exists():
            p.unlink()
    rs.movie_stats(spark, str(src / "*"), members, movies, out)
    after = sorted(tuple(r) for r in rs.movie_stats_table(spark, out).collect())
    assert before == after
    full = {r.movie_id: r for r in jobs.movie_rating_stats_stream(spark, odd, out=str(tmp_path / "one")).collect()}
    assert {r[0]: r[1] for r in after} == {k: v.n_ratings for k, v in full.items()}


def test_daily_counts_do_not_depend_on_files(spark, odd, tmp_path):
    """One file and several shuffled ones hold the same rows, so the days must agree."""
    ratings = spark.read.parquet(f"{odd}/ratings.parquet")
    ratings.union(ratings.limit(50)).repartition(5).write.parquet(str(tmp_path / "many" / "ratings.parquet"))
    one = jobs.daily_ratings_stream(spark, odd, out=str(tmp_path / "a"))
    many = jobs.daily_ratings_stream(spark, str(tmp_path / "many"), out=str(tmp_path / "b"))
    rows = lambda df: sorted((r.day, r.n_on_time, r.n_late, round(r.avg_on_time or 0, 9)) for r in df.collect())
    assert rows(one) == rows(many)


def test_a_backlog_of_many_files_is_one_batch(spark, tmp_path):
    seen = datetime(2020, 9, 14)  # within a day of the rating time
    ratings = [(user, movie, 5.0, 1_600_000_000, seen) for user in range(12) for movie in (1, 2)]
    (spark.createDataFrame(ratings, rs.RATINGS_SCHEMA).repartition(12, "user_id")
     .write.parquet(str(tmp_path / "ratings.parquet")))
    spark.range(12).toDF("user_id").write.parquet(str(tmp_path / "members.parquet"))
    spark.range(1, 3).toDF("movie_id").write.parquet(str(tmp_path / "movies.parquet"))
    assert len(list((tmp_path / "ratings.parquet").glob("*.parquet"))) > 1
    got = {name: getattr(jobs, name)(spark, str(tmp_path), out=str(tmp_path / name)).collect() for name in NAMES}
    assert sorted((r.user_id, r.movie_id) for r in got["ratings_ingest"]) == [r[:2] for r in ratings]
    assert sorted(tuple(r) for r in got["movie_rating_stats_stream"]) == [(1, 12, 5.0, 12), (2, 12, 5.0, 12)]
    assert [(r.n_on_time, r.n_late) for r in got["daily_ratings_stream"]] == [(24, 0)]
    for name in NAMES:
        assert [p.name for p in (tmp_path / name / "_checkpoint" / "commits").iterdir() if p.name.isdigit()] == ["0"]
