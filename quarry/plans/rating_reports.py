"""Rating report jobs over the movies, members and ratings tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ordering, ratings as rt, reports
from quarry.session import fresh_path
from quarry.sources.sinks import read_text_lines, sink_text
from quarry.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def one_star_titles(spark: SparkSession, root: str, n: int = 10, out: str | None = None) -> DataFrame:
    """First ``n`` distinct one-star titles in title order, also written as text lines in 10 files."""
    movies, ratings = _tables(spark, root, "movies", "ratings")
    top = reports.one_star_titles(movies, ratings, n)
    target = out or fresh_path(spark, "one_star_titles")
    sink_text(top, target, ["title"], n_files=10, order=["title"])
    lines = read_text_lines(spark, target)
    return lines.orderBy("file", "pos").select(F.col("value").alias("title"))


def sorted_text_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every one-star title written to 10 range-partitioned text files; read back with line numbers."""
    movies, ratings = _tables(spark, root, "movies", "ratings")
    titles = reports.one_star_titles(movies, ratings, n=None)
    target = out or fresh_path(spark, "one_star_export")
    sink_text(titles, target, ["title"], n_files=10, order=["title"])
    lines = read_text_lines(spark, target)
    numbered = ordering.ordered_index(lines, [("file", True), ("pos", True)], name="line_no", start=1)
    return numbered.select("line_no", F.col("value").alias("title"))


def low_rated_titles_of_year(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    movies, ratings = _tables(spark, root, "movies", "ratings")
    return reports.low_rated_titles(movies, ratings, year)


def five_star_titles_of_year(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    movies, ratings = _tables(spark, root, "movies", "ratings")
    return reports.five_star_titles(movies, ratings, year)


def members_per_occupation(spark: SparkSession, root: str) -> DataFrame:
    return reports.members_per_occupation(read_table(spark, root, "members"))


def average_rating_by_title(spark: SparkSession, root: str, year: int = 1998) -> DataFrame:
    movies, ratings = _tables(spark, root, "movies", "ratings")
    return reports.average_rating_by_title(movies, ratings, year)


def average_rating_by_age(spark: SparkSession, root: str) -> DataFrame:
    members, ratings = _tables(spark, root, "members", "ratings")
    return reports.average_rating_by_age(members, ratings)


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.entity_counts(read_table(spark, root, "ratings"))


def dense_member_index(spark: SparkSession, root: str) -> DataFrame:
    members = read_table(spark, root, "members").select("user_id")
    return ordering.dense_index(members, "user_id").select("user_id", "idx")


def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    return reports.movie_genres(read_table(spark, root, "movies"))


def unrated_movie_counts(spark: SparkSession, root: str) -> DataFrame:
    members, movies, ratings = _tables(spark, root, "members", "movies", "ratings")
    return reports.unrated_movie_counts(members, movies, ratings)


def rating_star_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.rating_star_histogram(read_table(spark, root, "ratings"))


def rating_rejects(spark: SparkSession, root: str) -> DataFrame:
    ratings, members, movies = _tables(spark, root, "ratings", "members", "movies")
    return rt.rejected_ratings(ratings, members, movies)
