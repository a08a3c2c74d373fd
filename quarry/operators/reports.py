"""Rating reports over movies, members and ratings.

Each report is one declarative plan: filters and projections reach the
Parquet scan, joins to the dimension tables are left to the planner (it
broadcasts a side only when its measured size is under the broadcast
threshold), and aggregations combine partially before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import is_valid_star, round_half_up


def _rated(movies: DataFrame, ratings: DataFrame, stars) -> DataFrame:
    """Movies with at least one non-NULL rating among ``stars`` (semi join, no fan-out)."""
    hits = ratings.where(F.col("rating").isin(*stars)).select("movie_id")
    return movies.join(hits, "movie_id", "left_semi")


def of_year(movies: DataFrame, year: int) -> DataFrame:
    """Movies whose title contains '(year)' anywhere."""
    return movies.where(F.col("title").contains(f"({year})"))


def one_star_titles(movies: DataFrame, ratings: DataFrame, n: int | None = 10) -> DataFrame:
    """Distinct titles with a rating of exactly 1, in binary title order; the first ``n`` if given."""
    titles = (_rated(movies.select("movie_id", "title"), ratings, [1.0])
              .where(F.col("title").isNotNull()).select("title").distinct())
    ordered = titles.orderBy("title")
    return ordered.limit(n) if n is not None else ordered


def low_rated_titles(movies: DataFrame, ratings: DataFrame, year: int = 2000) -> DataFrame:
    """Distinct titles of the year with any rating of 1 or 2, in title order."""
    films = of_year(movies.select("movie_id", "title"), year)
    return (_rated(films, ratings, [1.0, 2.0]).where(F.col("title").isNotNull())
            .select("title").distinct().orderBy("title"))


def five_star_titles(movies: DataFrame, ratings: DataFrame, year: int = 2000) -> DataFrame:
    """Distinct (title, genres) of the year's movies with any rating of 5, by title."""
    films = of_year(movies.select("movie_id", "title", "genres"), year)
    return (_rated(films, ratings, [5.0]).where(F.col("title").isNotNull())
            .select("title", "genres").distinct().orderBy("title", "genres"))


def members_per_occupation(members: DataFrame) -> DataFrame:
    """Members per non-NULL occupation code, in numeric order."""
    return (members.where(F.col("occupation").isNotNull()).groupBy("occupation")
            .agg(F.count("*").alias("n_members")).orderBy("occupation"))


def average_rating_by_title(movies: DataFrame, ratings: DataFrame, year: int = 1998) -> DataFrame:
    """Mean rating (one decimal, half up) and count per title of the year's movies.

    Grouping is by title, so movies that share a title are merged.
    """
    films = of_year(movies.select("movie_id", "title"), year).where(F.col("title").isNotNull())
    rated = ratings.where(F.col("rating").isNotNull()).select("movie_id", "rating")
    return (rated.join(films, "movie_id").groupBy("title")
            .agg(round_half_up(F.avg("rating"), 1).alias("avg_rating"),
                 F.count("*").alias("n_ratings")))


def average_rating_by_age(members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating (one decimal, half up) over ratings rows per member age code; NULL age is a group.

    Ratings are pre-aggregated per user before the join to members, so the
    join moves one row per member instead of one per rating and a hot member
    costs no more than any other.
    """
    per_user = (ratings.where(F.col("rating").isNotNull()).groupBy("user_id")
                .agg(F.sum("rating").alias("_s"), F.count("*").alias("_n")))
    return (per_user.join(members.select("user_id", "age"), "user_id").groupBy("age")
            .agg(round_half_up(F.sum("_s") / F.sum("_n"), 1).alias("avg_rating"),
                 F.sum("_n").alias("n_ratings"))
            .orderBy(F.col("age").asc_nulls_first()))


def entity_counts(ratings: DataFrame) -> DataFrame:
    """Exact numbers of distinct user_id and movie_id values in ratings."""
    return ratings.agg(F.count_distinct("user_id").alias("n_users"),
                       F.count_distinct("movie_id").alias("n_movies"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per distinct (movie_id, genre), genres split on '|', empty pieces dropped."""
    listed = movies.where(F.col("genres").isNotNull() & (F.col("genres") != "(no genres listed)"))
    return (listed.select("movie_id", F.explode(F.split("genres", r"\|", -1)).alias("genre"))
            .where(F.col("genre") != "").distinct())


def unrated_movie_counts(members: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per member: movies rated (any ratings row for a catalogue movie) and movies never rated.

    n_unrated is the catalogue size minus n_rated, so no member-by-movie
    product is ever formed.
    """
    catalogue = movies.select("movie_id").distinct()
    rated = (ratings.select("user_id", "movie_id").join(catalogue, "movie_id", "left_semi")
             .distinct().groupBy("user_id").agg(F.count("*").alias("n_rated")))
    n_movies = catalogue.agg(F.count("*")).scalar()
    out = (members.select("user_id").join(rated, "user_id", "left")
           .withColumn("n_rated", F.coalesce("n_rated", F.lit(0)).cast("bigint")))
    return out.select("user_id", "n_rated", (n_movies - F.col("n_rated")).alias("n_unrated"))


def rating_star_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value (NULL included) and whether the value is a valid star."""
    return (ratings.groupBy("rating").agg(F.count("*").alias("n"))
            .withColumn("valid", is_valid_star(F.col("rating"))))
