"""Rating reports against their reference SQL, on the sf0.01 tables and on the odd-row tables."""

import pytest

ORDERED = {"one_star_titles", "low_rated_titles_of_year", "members_per_occupation",
           "average_rating_by_age", "sorted_text_export"}
NAMES = ["average_rating_by_title", "average_rating_by_age", "one_star_titles", "sorted_text_export",
         "low_rated_titles_of_year", "five_star_titles_of_year", "members_per_occupation",
         "entity_counts", "dense_member_index", "movie_genres", "unrated_movie_counts",
         "rating_star_histogram", "rating_rejects"]


def test_dense_index_many_buckets(spark):
    from quarry.operators.ordering import ordered_index
    df = spark.range(0, 5000).selectExpr("id * 7 % 5003 AS k")
    out = ordered_index(df, [("k", True)], n_buckets=13).orderBy("k").collect()
    assert [r.idx for r in out] == list(range(5000))
    assert all(a.k < b.k for a, b in zip(out, out[1:]))
