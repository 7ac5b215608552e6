"""Dashboards, careers, corrections, estimates and distances between people."""

import math
import statistics
from collections import defaultdict

import pytest

import compare
from reelhouse.plans import insights, jobs

STATED = ("money_by_year_country_genre", "careers", "corrected_film_values")


@pytest.mark.parametrize("name", STATED)
def test_equals_reference_statement(spark, small_dir, odd_dir, name):
    for folder in (small_dir, odd_dir):
        found, statement = getattr(insights, name)(spark, folder), getattr(insights, name.upper() + "_SQL")
        assert compare.assert_same_bag(found, compare.duck(folder), statement) > 0


def test_estimates_beat_the_median(spark, small_dir):
    films = {r["movie_id"]: r["revenue"] for r in jobs.current_films(spark, small_dir).collect()}
    found = {r["movie_id"]: r for r in insights.estimated_revenues(spark, small_dir).collect()}
    assert set(found) == {i for i, revenue in films.items() if i % 5 == 0 or not revenue}
    assert all(r["estimated_revenue"] > 0 and r["held_out"] == (i % 5 == 0) for i, r in found.items())
    usual = statistics.median(r for i, r in films.items() if i % 5 and r)
    known = {i: r for i, r in films.items() if i % 5 == 0 and r}
    errors = [abs(math.log(found[i]["estimated_revenue"] / r)) for i, r in known.items()]
    guesses = [abs(math.log(usual / r)) for r in known.values()]
    assert sum(errors) < 0.9 * sum(guesses)


def test_estimates_without_any_known_revenue(spark):
    films = spark.createDataFrame([(1, None, 5.0), (2, 0.0, None)], "movie_id long, revenue double, budget double")
    found = insights.estimate_revenue(films, films["movie_id"] % 5 == 0).collect()
    assert [r["estimated_revenue"] for r in found] == [1.0, 1.0]


def distances(credits, start):
    films = defaultdict(set)
    for film, person in credits:
        films[person].add(film)
    people = defaultdict(set)
    for film, person in credits:
        people[film].add(person)
    out, level = {start: 0}, [start]
    while level:
        near = {q for p in level for film in films[p] for q in people[film]} - set(out)
        out.update(dict.fromkeys(near, out[level[0]] + 1))
        level = list(near)
    return out


def test_distances_equal_a_plain_search(spark, small_dir):
    rows = jobs.silver_movies_casts(spark, small_dir).select("movie_id", "person_id").distinct().collect()
    credits = {(f, p) for f, p in rows if f is not None and p not in (None, 1)}
    counts = defaultdict(int)
    for _, person in credits:
        counts[person] += 1
    start = min(counts, key=lambda p: (-counts[p], p))
    found = insights.distances_from_busiest_person(spark, small_dir).collect()
    assert sorted(map(tuple, found)) == sorted(distances(credits, start).items())


def test_distances_along_a_chain(spark):
    # Made up: person i and person i + 1 share film i; two others share a film of their own.
    rows = [(i, p) for i in range(10, 16) for p in (i, i + 1)] + [(90, 90), (90, 91), (99, 1), (99, 10), (None, 91)]
    credits = spark.createDataFrame(rows, "movie_id long, person_id long")
    assert dict(map(tuple, insights.costar_distance(credits, 10).collect())) == {10 + d: d for d in range(7)}
    assert insights.costar_distance(credits.limit(0)).count() == 0
